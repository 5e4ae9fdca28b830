-- Per academic term: its span and sortable year-term code.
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
)
SELECT year, term, start_of_term, end_of_term, yearterm_sort FROM terms
