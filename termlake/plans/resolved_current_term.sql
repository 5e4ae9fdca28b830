-- The current term at 2024-02-01 12:00 (school wall time) with its bounds and the moment as
-- UTC instants, and whether it is running.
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
current AS (
    SELECT * FROM terms WHERE end_of_term >= TIMESTAMP '2024-02-01 12:00:00'
    ORDER BY end_of_term, yearterm_sort LIMIT 1
)
SELECT year, term, make_timestamp(epoch_us(timezone('US/Eastern', start_of_term))) AS start_utc, make_timestamp(epoch_us(timezone('US/Eastern', end_of_term))) AS end_utc, yearterm_sort, yearterm,
    make_timestamp(epoch_us(timezone('US/Eastern', TIMESTAMP '2024-02-01 12:00:00'))) AS as_of_utc,
    coalesce(make_timestamp(epoch_us(timezone('US/Eastern', start_of_term))) <= make_timestamp(epoch_us(timezone('US/Eastern', TIMESTAMP '2024-02-01 12:00:00'))) AND make_timestamp(epoch_us(timezone('US/Eastern', TIMESTAMP '2024-02-01 12:00:00'))) <= make_timestamp(epoch_us(timezone('US/Eastern', end_of_term))), FALSE) AS in_term
FROM current
