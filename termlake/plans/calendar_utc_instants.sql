-- Every calendar row with its three dates as the UTC instants of their US/Eastern wall times.
SELECT ACADEMIC_YEAR, ACADEMIC_TERM, ACADEMIC_SESSION,
    make_timestamp(epoch_us(timezone('US/Eastern', START_DATE))) AS START_DATE, make_timestamp(epoch_us(timezone('US/Eastern', END_DATE))) AS END_DATE, make_timestamp(epoch_us(timezone('US/Eastern', FINAL_END_DATE))) AS FINAL_END_DATE
FROM academic_calendar
