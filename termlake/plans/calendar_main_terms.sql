-- Calendar sessions of the three main terms from 2004 on, matched exactly; repeats kept.
SELECT * FROM academic_calendar
WHERE ACADEMIC_YEAR >= '2004' AND ACADEMIC_TERM IN ('FALL', 'SPRING', 'SUMMER')
