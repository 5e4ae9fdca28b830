-- Per landed change batch of each replicated table: its landing time (from its name),
-- rows with repeats, distinct rows, distinct keys, deletes, change times that are null
-- tokens, and rows whose change time is before the landing of the table's previous batch.
WITH rows AS (
    SELECT 'users' AS table_name, * FROM (SELECT key_id, meta_ts, meta_action, batch, line FROM user_changes)
    UNION ALL
    SELECT 'course_sections', * FROM (SELECT key_id, meta_ts, meta_action, batch, line FROM section_changes)
    UNION ALL
    SELECT 'enrollments', * FROM (SELECT key_id, meta_ts, meta_action, batch, line FROM enrollment_changes)
),
batches AS (
    SELECT table_name, batch,
        CAST(strptime(substr(batch, 1, 16), '%Y%m%dT%H%M%SZ') AS TIMESTAMP) AS landed
    FROM (SELECT DISTINCT table_name, batch FROM rows)
),
ordered AS (
    SELECT *, lag(landed) OVER (PARTITION BY table_name ORDER BY batch) AS prev_landed FROM batches
)
SELECT r.table_name, r.batch, o.landed,
    count(*) AS rows,
    count(DISTINCT r.line) AS distinct_rows,
    count(DISTINCT r.key_id) AS keys,
    count(*) FILTER (WHERE r.meta_action = 'D') AS deletes,
    count(*) FILTER (WHERE r.meta_ts IS NULL OR r.meta_ts IN ('\N', '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')) AS null_ts,
    count(*) FILTER (WHERE CASE WHEN regexp_full_match(r.meta_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN make_timestamp(epoch_us(try_strptime(r.meta_ts, '%Y-%m-%dT%H:%M:%S.%gZ'))) WHEN regexp_full_match(r.meta_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}[+-][0-9]{2}:[0-9]{2}') THEN make_timestamp(epoch_us(try_strptime(r.meta_ts, '%Y-%m-%d %H:%M:%S.%f%z'))) END < o.prev_landed) AS late_rows
FROM rows r JOIN ordered o USING (table_name, batch)
GROUP BY r.table_name, r.batch, o.landed
