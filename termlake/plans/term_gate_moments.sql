-- For each of seven moments (school wall time): the current term's label and tag, and
-- whether it is running, bounds inclusive.
WITH sessions AS (
    SELECT DISTINCT ACADEMIC_YEAR, ACADEMIC_TERM, ACADEMIC_SESSION, START_DATE, END_DATE, FINAL_END_DATE
    FROM academic_calendar
    WHERE ACADEMIC_YEAR >= '2004' AND ACADEMIC_TERM IN ('FALL', 'SPRING', 'SUMMER')
),
terms AS (
    SELECT
        ACADEMIC_YEAR AS year,
        ACADEMIC_TERM AS term,
        min(START_DATE) AS start_of_term,
        max(FINAL_END_DATE) AS end_of_term,
        ACADEMIC_YEAR || CASE ACADEMIC_TERM WHEN 'SPRING' THEN '01' WHEN 'SUMMER' THEN '02' WHEN 'FALL' THEN '03' ELSE '00' END AS yearterm_sort,
        ACADEMIC_YEAR || '.' || upper(substr(ACADEMIC_TERM, 1, 1)) || lower(substr(ACADEMIC_TERM, 2)) AS yearterm,
        ACADEMIC_YEAR || ACADEMIC_TERM AS term_tag
    FROM sessions
    GROUP BY ACADEMIC_YEAR, ACADEMIC_TERM
),
moments(as_of) AS (
    VALUES (TIMESTAMP '2024-01-05 12:00:00'), (TIMESTAMP '2024-01-16 00:00:00'), (TIMESTAMP '2024-05-10 00:00:00'),
        (TIMESTAMP '2024-05-10 00:00:01'), (TIMESTAMP '2024-08-28 12:00:00'), (TIMESTAMP '2024-10-01 12:00:00'),
        (TIMESTAMP '2026-02-01 12:00:00')
),
ranked AS (
    SELECT m.as_of, t.*, row_number() OVER (PARTITION BY m.as_of ORDER BY t.end_of_term NULLS LAST, t.yearterm_sort) AS rn
    FROM moments m LEFT JOIN terms t ON t.end_of_term >= m.as_of
)
SELECT as_of, yearterm, term_tag, coalesce(start_of_term <= as_of AND as_of <= end_of_term, FALSE) AS in_term
FROM ranked WHERE rn = 1
