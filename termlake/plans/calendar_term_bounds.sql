-- Per year and term: earliest session start, latest end and latest final-exam end.
WITH sessions AS (
    SELECT DISTINCT ACADEMIC_YEAR, ACADEMIC_TERM, ACADEMIC_SESSION, START_DATE, END_DATE, FINAL_END_DATE
    FROM academic_calendar
    WHERE ACADEMIC_YEAR >= '2004' AND ACADEMIC_TERM IN ('FALL', 'SPRING', 'SUMMER')
)
SELECT ACADEMIC_YEAR, ACADEMIC_TERM, min(START_DATE) AS START_DATE, max(END_DATE) AS END_DATE,
    max(FINAL_END_DATE) AS FINAL_END_DATE
FROM sessions
GROUP BY ACADEMIC_YEAR, ACADEMIC_TERM
