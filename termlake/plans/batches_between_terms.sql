-- Per table, the change batches that landed while no academic term was running (term
-- bounds as UTC instants of their US/Eastern wall times, inclusive): how many, their rows
-- and the first and last landing.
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
batches AS (
    SELECT table_name, batch, count(*) AS rows,
        CAST(strptime(substr(batch, 1, 16), '%Y%m%dT%H%M%SZ') AS TIMESTAMP) AS landed
    FROM (
    SELECT 'users' AS table_name, batch FROM user_changes
    UNION ALL
    SELECT 'course_sections' AS table_name, batch FROM section_changes
    UNION ALL
    SELECT 'enrollments' AS table_name, batch FROM enrollment_changes
    )
    GROUP BY table_name, batch
)
SELECT table_name, count(*) AS batches, sum(rows) AS rows, min(landed) AS first_landed, max(landed) AS last_landed
FROM batches b
WHERE NOT EXISTS (SELECT 1 FROM terms t WHERE t.start_utc <= b.landed AND b.landed <= t.end_utc)
GROUP BY table_name
