-- Change rows and changed records per table and the academic term containing each
-- change time (term bounds as UTC instants of their US/Eastern wall times, inclusive; if
-- several terms contain it, the one ending first, then the smaller sort code).
WITH terms AS (
    SELECT
        ACADEMIC_YEAR || CASE ACADEMIC_TERM WHEN 'SPRING' THEN '01' WHEN 'SUMMER' THEN '02' WHEN 'FALL' THEN '03' ELSE '00' END AS yearterm_sort,
        ACADEMIC_YEAR || ACADEMIC_TERM AS term_tag,
        make_timestamp(epoch_us(timezone('US/Eastern', min(START_DATE)))) AS start_utc,
        make_timestamp(epoch_us(timezone('US/Eastern', max(FINAL_END_DATE)))) AS end_utc
    FROM (
        SELECT DISTINCT ACADEMIC_YEAR, ACADEMIC_TERM, ACADEMIC_SESSION, START_DATE, END_DATE, FINAL_END_DATE
        FROM academic_calendar
        WHERE ACADEMIC_YEAR >= '2004' AND ACADEMIC_TERM IN ('FALL', 'SPRING', 'SUMMER')
    )
    GROUP BY ACADEMIC_YEAR, ACADEMIC_TERM
),
change_rows AS (
    SELECT table_name, key_id, CASE WHEN regexp_full_match(meta_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN make_timestamp(epoch_us(try_strptime(meta_ts, '%Y-%m-%dT%H:%M:%S.%gZ'))) WHEN regexp_full_match(meta_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}[+-][0-9]{2}:[0-9]{2}') THEN make_timestamp(epoch_us(try_strptime(meta_ts, '%Y-%m-%d %H:%M:%S.%f%z'))) END AS ts, row_number() OVER () AS rid
    FROM (
    SELECT 'users' AS table_name, key_id, meta_ts FROM user_changes
    UNION ALL
    SELECT 'course_sections' AS table_name, key_id, meta_ts FROM section_changes
    UNION ALL
    SELECT 'enrollments' AS table_name, key_id, meta_ts FROM enrollment_changes
    )
),
tagged AS (
    SELECT c.table_name, c.key_id, (
        SELECT t.term_tag FROM terms t
        WHERE c.ts IS NOT NULL AND t.start_utc <= c.ts AND c.ts <= t.end_utc
        ORDER BY t.end_utc, t.yearterm_sort LIMIT 1
    ) AS term_tag
    FROM change_rows c
)
SELECT table_name, term_tag, count(*) AS rows, count(DISTINCT key_id) AS keys
FROM tagged
GROUP BY table_name, term_tag
