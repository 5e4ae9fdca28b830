-- Keys of each replicated table whose winning row under the merge rule is a delete,
-- with the winner's change time and batch.
WITH candidates AS (
    SELECT table_name, key_id, CASE WHEN regexp_full_match(meta_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN make_timestamp(epoch_us(try_strptime(meta_ts, '%Y-%m-%dT%H:%M:%S.%gZ'))) WHEN regexp_full_match(meta_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}[+-][0-9]{2}:[0-9]{2}') THEN make_timestamp(epoch_us(try_strptime(meta_ts, '%Y-%m-%d %H:%M:%S.%f%z'))) END AS ts, NULL AS meta_action, 0 AS src, export_file AS arrival, line, NULL AS batch
    FROM (
    SELECT 'users' AS table_name, key_id, meta_ts, export_file, line FROM user_snapshot
    UNION ALL
    SELECT 'course_sections' AS table_name, key_id, meta_ts, export_file, line FROM section_snapshot
    UNION ALL
    SELECT 'enrollments' AS table_name, key_id, meta_ts, export_file, line FROM enrollment_snapshot
    )
    UNION ALL
    SELECT table_name, key_id, CASE WHEN regexp_full_match(meta_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN make_timestamp(epoch_us(try_strptime(meta_ts, '%Y-%m-%dT%H:%M:%S.%gZ'))) WHEN regexp_full_match(meta_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}[+-][0-9]{2}:[0-9]{2}') THEN make_timestamp(epoch_us(try_strptime(meta_ts, '%Y-%m-%d %H:%M:%S.%f%z'))) END AS ts, meta_action, 1 AS src, batch AS arrival, line, batch
    FROM (
    SELECT 'users' AS table_name, key_id, meta_ts, meta_action, batch, line FROM user_changes
    UNION ALL
    SELECT 'course_sections' AS table_name, key_id, meta_ts, meta_action, batch, line FROM section_changes
    UNION ALL
    SELECT 'enrollments' AS table_name, key_id, meta_ts, meta_action, batch, line FROM enrollment_changes
    )
),
winners AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY table_name, key_id ORDER BY ts DESC NULLS FIRST, src DESC, arrival DESC, line DESC
        ) AS rn
        FROM candidates
    ) WHERE rn = 1
)
SELECT table_name, key_id, ts AS deleted_ts, batch
FROM winners
WHERE meta_action = 'D'
