-- Change rows older than a change of the same record that arrived before them. Arrival
-- is the snapshot first, then batches in name order, then lines; newer_ts is the latest
-- change time among earlier arrivals. Null change times are never reported or counted.
WITH snapshot_rows AS (
    SELECT 'users' AS table_name, key_id, meta_ts FROM user_snapshot
    UNION ALL
    SELECT 'course_sections' AS table_name, key_id, meta_ts FROM section_snapshot
    UNION ALL
    SELECT 'enrollments' AS table_name, key_id, meta_ts FROM enrollment_snapshot
),
change_rows AS (
    SELECT DISTINCT * FROM (
    SELECT 'users' AS table_name, key_id, batch, line, meta_ts FROM user_changes
    UNION ALL
    SELECT 'course_sections' AS table_name, key_id, batch, line, meta_ts FROM section_changes
    UNION ALL
    SELECT 'enrollments' AS table_name, key_id, batch, line, meta_ts FROM enrollment_changes
    )
),
arrivals AS (
    SELECT table_name, key_id, 0 AS src, '' AS batch, 0 AS line, CASE WHEN regexp_full_match(meta_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN make_timestamp(epoch_us(try_strptime(meta_ts, '%Y-%m-%dT%H:%M:%S.%gZ'))) WHEN regexp_full_match(meta_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}[+-][0-9]{2}:[0-9]{2}') THEN make_timestamp(epoch_us(try_strptime(meta_ts, '%Y-%m-%d %H:%M:%S.%f%z'))) END AS ts FROM snapshot_rows
    UNION ALL
    SELECT table_name, key_id, 1 AS src, batch, line, CASE WHEN regexp_full_match(meta_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN make_timestamp(epoch_us(try_strptime(meta_ts, '%Y-%m-%dT%H:%M:%S.%gZ'))) WHEN regexp_full_match(meta_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}[+-][0-9]{2}:[0-9]{2}') THEN make_timestamp(epoch_us(try_strptime(meta_ts, '%Y-%m-%d %H:%M:%S.%f%z'))) END AS ts FROM change_rows
),
ordered AS (
    SELECT *, max(ts) OVER (
        PARTITION BY table_name, key_id ORDER BY src, batch, line
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newer_ts
    FROM arrivals
)
SELECT table_name, key_id, batch, line, ts AS meta_ts, newer_ts
FROM ordered
WHERE src = 1 AND ts < newer_ts
