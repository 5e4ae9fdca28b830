-- Per replicated table at 2024-02-01 12:00 (school wall time): where its next run resumes
-- (its latest cursor for the current term, else the term start) and the change rows waiting.
WITH terms AS (
    SELECT ACADEMIC_YEAR || ACADEMIC_TERM AS term_tag,
        ACADEMIC_YEAR || CASE ACADEMIC_TERM WHEN 'SPRING' THEN '01' WHEN 'SUMMER' THEN '02' WHEN 'FALL' THEN '03' ELSE '00' END AS yearterm_sort,
        min(START_DATE) AS start_of_term, max(FINAL_END_DATE) AS end_of_term
    FROM (SELECT DISTINCT * FROM academic_calendar WHERE ACADEMIC_YEAR >= '2004' AND ACADEMIC_TERM IN ('FALL', 'SPRING', 'SUMMER'))
    GROUP BY ACADEMIC_YEAR, ACADEMIC_TERM
),
cur AS (
    SELECT term_tag, make_timestamp(epoch_us(timezone('US/Eastern', start_of_term))) AS start_utc, make_timestamp(epoch_us(timezone('US/Eastern', end_of_term))) AS end_utc, make_timestamp(epoch_us(timezone('US/Eastern', TIMESTAMP '2024-02-01 12:00:00'))) AS as_of_utc
    FROM terms WHERE end_of_term >= TIMESTAMP '2024-02-01 12:00:00'
    ORDER BY end_of_term, yearterm_sort LIMIT 1
)
    SELECT 'users' AS table_name, cur.term_tag,
        coalesce(k.since, cur.start_utc) AS since, k.since IS NOT NULL AS from_cursor,
        (SELECT count(*) FROM user_changes r
          WHERE CAST(strptime(substr(r.batch, 1, 16), '%Y%m%dT%H%M%SZ') AS TIMESTAMP) <= cur.as_of_utc AND ((CASE WHEN regexp_full_match(r.meta_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN make_timestamp(epoch_us(try_strptime(r.meta_ts, '%Y-%m-%dT%H:%M:%S.%gZ'))) WHEN regexp_full_match(r.meta_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}[+-][0-9]{2}:[0-9]{2}') THEN make_timestamp(epoch_us(try_strptime(r.meta_ts, '%Y-%m-%d %H:%M:%S.%f%z'))) END) IS NULL OR (CASE WHEN regexp_full_match(r.meta_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN make_timestamp(epoch_us(try_strptime(r.meta_ts, '%Y-%m-%dT%H:%M:%S.%gZ'))) WHEN regexp_full_match(r.meta_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}[+-][0-9]{2}:[0-9]{2}') THEN make_timestamp(epoch_us(try_strptime(r.meta_ts, '%Y-%m-%d %H:%M:%S.%f%z'))) END) >= coalesce(k.since, cur.start_utc))) AS rows_pending
    FROM cur, (SELECT max(c.last_seen) AS since FROM (SELECT run_id, table_name, term_tag, make_timestamp(epoch_us(last_seen)) AS last_seen, current_path FROM sync_cursors) c, cur WHERE c.table_name = 'users' AND c.term_tag = cur.term_tag) k
UNION ALL
    SELECT 'course_sections' AS table_name, cur.term_tag,
        coalesce(k.since, cur.start_utc) AS since, k.since IS NOT NULL AS from_cursor,
        (SELECT count(*) FROM section_changes r
          WHERE CAST(strptime(substr(r.batch, 1, 16), '%Y%m%dT%H%M%SZ') AS TIMESTAMP) <= cur.as_of_utc AND ((CASE WHEN regexp_full_match(r.meta_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN make_timestamp(epoch_us(try_strptime(r.meta_ts, '%Y-%m-%dT%H:%M:%S.%gZ'))) WHEN regexp_full_match(r.meta_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}[+-][0-9]{2}:[0-9]{2}') THEN make_timestamp(epoch_us(try_strptime(r.meta_ts, '%Y-%m-%d %H:%M:%S.%f%z'))) END) IS NULL OR (CASE WHEN regexp_full_match(r.meta_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN make_timestamp(epoch_us(try_strptime(r.meta_ts, '%Y-%m-%dT%H:%M:%S.%gZ'))) WHEN regexp_full_match(r.meta_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}[+-][0-9]{2}:[0-9]{2}') THEN make_timestamp(epoch_us(try_strptime(r.meta_ts, '%Y-%m-%d %H:%M:%S.%f%z'))) END) >= coalesce(k.since, cur.start_utc))) AS rows_pending
    FROM cur, (SELECT max(c.last_seen) AS since FROM (SELECT run_id, table_name, term_tag, make_timestamp(epoch_us(last_seen)) AS last_seen, current_path FROM sync_cursors) c, cur WHERE c.table_name = 'course_sections' AND c.term_tag = cur.term_tag) k
UNION ALL
    SELECT 'enrollments' AS table_name, cur.term_tag,
        coalesce(k.since, cur.start_utc) AS since, k.since IS NOT NULL AS from_cursor,
        (SELECT count(*) FROM enrollment_changes r
          WHERE CAST(strptime(substr(r.batch, 1, 16), '%Y%m%dT%H%M%SZ') AS TIMESTAMP) <= cur.as_of_utc AND ((CASE WHEN regexp_full_match(r.meta_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN make_timestamp(epoch_us(try_strptime(r.meta_ts, '%Y-%m-%dT%H:%M:%S.%gZ'))) WHEN regexp_full_match(r.meta_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}[+-][0-9]{2}:[0-9]{2}') THEN make_timestamp(epoch_us(try_strptime(r.meta_ts, '%Y-%m-%d %H:%M:%S.%f%z'))) END) IS NULL OR (CASE WHEN regexp_full_match(r.meta_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN make_timestamp(epoch_us(try_strptime(r.meta_ts, '%Y-%m-%dT%H:%M:%S.%gZ'))) WHEN regexp_full_match(r.meta_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}[+-][0-9]{2}:[0-9]{2}') THEN make_timestamp(epoch_us(try_strptime(r.meta_ts, '%Y-%m-%d %H:%M:%S.%f%z'))) END) >= coalesce(k.since, cur.start_utc))) AS rows_pending
    FROM cur, (SELECT max(c.last_seen) AS since FROM (SELECT run_id, table_name, term_tag, make_timestamp(epoch_us(last_seen)) AS last_seen, current_path FROM sync_cursors) c, cur WHERE c.table_name = 'enrollments' AND c.term_tag = cur.term_tag) k
