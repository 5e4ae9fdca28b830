-- Distinct calendar sessions of the three main terms from 2004 on (nulls equal nulls).
WITH sessions AS (
    SELECT DISTINCT ACADEMIC_YEAR, ACADEMIC_TERM, ACADEMIC_SESSION, START_DATE, END_DATE, FINAL_END_DATE
    FROM academic_calendar
    WHERE ACADEMIC_YEAR >= '2004' AND ACADEMIC_TERM IN ('FALL', 'SPRING', 'SUMMER')
)
SELECT * FROM sessions
