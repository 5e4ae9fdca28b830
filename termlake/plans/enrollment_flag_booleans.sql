-- The enrollment privilege flag as a boolean: null tokens null; Yes/True/TRUE/true/1/1.0
-- true; No/False/FALSE/false/0/0.0 false; any other text null and flagged bad.
WITH cells AS (
    SELECT batch, line, key_id, value_limit_privileges_to_course_section AS raw,
        CASE WHEN value_limit_privileges_to_course_section IN ('\N', '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE value_limit_privileges_to_course_section END AS cell
    FROM enrollment_changes
)
SELECT batch, line, key_id, raw,
    CASE WHEN cell IN ('Yes', 'True', 'TRUE', 'true', '1', '1.0') THEN TRUE
         WHEN cell IN ('No', 'False', 'FALSE', 'false', '0', '0.0') THEN FALSE END AS parsed,
    cell IS NOT NULL AND cell NOT IN ('Yes', 'True', 'TRUE', 'true', '1', '1.0', 'No', 'False', 'FALSE', 'false', '0', '0.0') AS bad
FROM cells
