-- Keys exported on more than one line of a snapshot: how many copies, and the file and
-- line of the copy the merge keeps (latest change time with a null time latest, then the
-- later export file, then the larger line).
WITH rows AS (
    SELECT 'users' AS table_name, key_id, export_file, line, meta_ts FROM user_snapshot
    UNION ALL
    SELECT 'course_sections', key_id, export_file, line, meta_ts FROM section_snapshot
    UNION ALL
    SELECT 'enrollments', key_id, export_file, line, meta_ts FROM enrollment_snapshot
),
timed AS (
    SELECT table_name, key_id, export_file, line, CASE WHEN regexp_full_match(meta_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN make_timestamp(epoch_us(try_strptime(meta_ts, '%Y-%m-%dT%H:%M:%S.%gZ'))) WHEN regexp_full_match(meta_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}[+-][0-9]{2}:[0-9]{2}') THEN make_timestamp(epoch_us(try_strptime(meta_ts, '%Y-%m-%d %H:%M:%S.%f%z'))) END AS ts FROM rows
),
ranked AS (
    SELECT *,
        count(*) OVER (PARTITION BY table_name, key_id) AS copies,
        row_number() OVER (PARTITION BY table_name, key_id ORDER BY ts DESC NULLS FIRST, export_file DESC, line DESC) AS rn
    FROM timed
)
SELECT table_name, key_id, copies, export_file AS kept_file, line AS kept_line
FROM ranked
WHERE copies > 1 AND rn = 1
