-- Change rows older than the latest snapshot row of the same record, which the merge
-- ignores. Null change times on either side never count.
WITH snapshot_times AS (
    SELECT table_name, key_id, max(CASE WHEN regexp_full_match(meta_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN make_timestamp(epoch_us(try_strptime(meta_ts, '%Y-%m-%dT%H:%M:%S.%gZ'))) WHEN regexp_full_match(meta_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}[+-][0-9]{2}:[0-9]{2}') THEN make_timestamp(epoch_us(try_strptime(meta_ts, '%Y-%m-%d %H:%M:%S.%f%z'))) END) AS snapshot_ts
    FROM (
    SELECT 'users' AS table_name, key_id, meta_ts FROM user_snapshot
    UNION ALL
    SELECT 'course_sections' AS table_name, key_id, meta_ts FROM section_snapshot
    UNION ALL
    SELECT 'enrollments' AS table_name, key_id, meta_ts FROM enrollment_snapshot
    )
    GROUP BY table_name, key_id
),
change_rows AS (
    SELECT DISTINCT table_name, key_id, batch, line, CASE WHEN regexp_full_match(meta_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN make_timestamp(epoch_us(try_strptime(meta_ts, '%Y-%m-%dT%H:%M:%S.%gZ'))) WHEN regexp_full_match(meta_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}[+-][0-9]{2}:[0-9]{2}') THEN make_timestamp(epoch_us(try_strptime(meta_ts, '%Y-%m-%d %H:%M:%S.%f%z'))) END AS meta_ts
    FROM (
    SELECT 'users' AS table_name, key_id, batch, line, meta_ts FROM user_changes
    UNION ALL
    SELECT 'course_sections' AS table_name, key_id, batch, line, meta_ts FROM section_changes
    UNION ALL
    SELECT 'enrollments' AS table_name, key_id, batch, line, meta_ts FROM enrollment_changes
    )
)
SELECT c.table_name, c.key_id, c.batch, c.line, c.meta_ts, s.snapshot_ts
FROM change_rows c JOIN snapshot_times s USING (table_name, key_id)
WHERE c.meta_ts < s.snapshot_ts
