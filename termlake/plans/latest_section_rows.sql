-- The course sections table after its whole change feed: per key_id the winning row, whole. Cells are typed as the export schema
-- declares them (null tokens and cells failing their type become null). The winner has
-- the greatest change time, a null time counting as latest; ties go to change rows, then
-- the later batch or export file, then the larger line. Deletes stay as rows.
WITH base AS (
    SELECT r.key_id,
        CASE WHEN r.value_name IN ('\N', '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE r.value_name END AS value_name,
        CASE WHEN regexp_full_match(r.value_course_id, '[+-]?[0-9]+') THEN TRY_CAST(r.value_course_id AS BIGINT) END AS value_course_id,
        CASE WHEN r.value_sis_source_id IN ('\N', '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE r.value_sis_source_id END AS value_sis_source_id,
        CASE WHEN r.value_integration_id IN ('\N', '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE r.value_integration_id END AS value_integration_id,
        CASE WHEN regexp_full_match(r.value_start_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN make_timestamp(epoch_us(try_strptime(r.value_start_at, '%Y-%m-%dT%H:%M:%S.%gZ'))) WHEN regexp_full_match(r.value_start_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}[+-][0-9]{2}:[0-9]{2}') THEN make_timestamp(epoch_us(try_strptime(r.value_start_at, '%Y-%m-%d %H:%M:%S.%f%z'))) END AS value_start_at,
        CASE WHEN regexp_full_match(r.value_end_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN make_timestamp(epoch_us(try_strptime(r.value_end_at, '%Y-%m-%dT%H:%M:%S.%gZ'))) WHEN regexp_full_match(r.value_end_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}[+-][0-9]{2}:[0-9]{2}') THEN make_timestamp(epoch_us(try_strptime(r.value_end_at, '%Y-%m-%d %H:%M:%S.%f%z'))) END AS value_end_at,
        CASE WHEN r.value_restrict_enrollments_to_section_dates IN ('Yes', 'True', 'TRUE', 'true', '1', '1.0') THEN TRUE WHEN r.value_restrict_enrollments_to_section_dates IN ('No', 'False', 'FALSE', 'false', '0', '0.0') THEN FALSE END AS value_restrict_enrollments_to_section_dates,
        CASE WHEN r.value_default_section IN ('Yes', 'True', 'TRUE', 'true', '1', '1.0') THEN TRUE WHEN r.value_default_section IN ('No', 'False', 'FALSE', 'false', '0', '0.0') THEN FALSE END AS value_default_section,
        CASE WHEN r.value_workflow_state IN ('\N', '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE r.value_workflow_state END AS value_workflow_state,
        CASE WHEN regexp_full_match(r.value_created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN make_timestamp(epoch_us(try_strptime(r.value_created_at, '%Y-%m-%dT%H:%M:%S.%gZ'))) WHEN regexp_full_match(r.value_created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}[+-][0-9]{2}:[0-9]{2}') THEN make_timestamp(epoch_us(try_strptime(r.value_created_at, '%Y-%m-%d %H:%M:%S.%f%z'))) END AS value_created_at,
        CASE WHEN regexp_full_match(r.value_updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN make_timestamp(epoch_us(try_strptime(r.value_updated_at, '%Y-%m-%dT%H:%M:%S.%gZ'))) WHEN regexp_full_match(r.value_updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}[+-][0-9]{2}:[0-9]{2}') THEN make_timestamp(epoch_us(try_strptime(r.value_updated_at, '%Y-%m-%d %H:%M:%S.%f%z'))) END AS value_updated_at,
        CASE WHEN regexp_full_match(r.value_nonxlist_course_id, '[+-]?[0-9]+') THEN TRY_CAST(r.value_nonxlist_course_id AS BIGINT) END AS value_nonxlist_course_id,
        CASE WHEN regexp_full_match(r.meta_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN make_timestamp(epoch_us(try_strptime(r.meta_ts, '%Y-%m-%dT%H:%M:%S.%gZ'))) WHEN regexp_full_match(r.meta_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}[+-][0-9]{2}:[0-9]{2}') THEN make_timestamp(epoch_us(try_strptime(r.meta_ts, '%Y-%m-%d %H:%M:%S.%f%z'))) END AS meta_ts,
        r.export_file, r.line
    FROM section_snapshot r
),
changes AS (
    SELECT r.key_id,
        CASE WHEN r.value_name IN ('\N', '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE r.value_name END AS value_name,
        CASE WHEN regexp_full_match(r.value_course_id, '[+-]?[0-9]+') THEN TRY_CAST(r.value_course_id AS BIGINT) END AS value_course_id,
        CASE WHEN r.value_sis_source_id IN ('\N', '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE r.value_sis_source_id END AS value_sis_source_id,
        CASE WHEN r.value_integration_id IN ('\N', '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE r.value_integration_id END AS value_integration_id,
        CASE WHEN regexp_full_match(r.value_start_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN make_timestamp(epoch_us(try_strptime(r.value_start_at, '%Y-%m-%dT%H:%M:%S.%gZ'))) WHEN regexp_full_match(r.value_start_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}[+-][0-9]{2}:[0-9]{2}') THEN make_timestamp(epoch_us(try_strptime(r.value_start_at, '%Y-%m-%d %H:%M:%S.%f%z'))) END AS value_start_at,
        CASE WHEN regexp_full_match(r.value_end_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN make_timestamp(epoch_us(try_strptime(r.value_end_at, '%Y-%m-%dT%H:%M:%S.%gZ'))) WHEN regexp_full_match(r.value_end_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}[+-][0-9]{2}:[0-9]{2}') THEN make_timestamp(epoch_us(try_strptime(r.value_end_at, '%Y-%m-%d %H:%M:%S.%f%z'))) END AS value_end_at,
        CASE WHEN r.value_restrict_enrollments_to_section_dates IN ('Yes', 'True', 'TRUE', 'true', '1', '1.0') THEN TRUE WHEN r.value_restrict_enrollments_to_section_dates IN ('No', 'False', 'FALSE', 'false', '0', '0.0') THEN FALSE END AS value_restrict_enrollments_to_section_dates,
        CASE WHEN r.value_default_section IN ('Yes', 'True', 'TRUE', 'true', '1', '1.0') THEN TRUE WHEN r.value_default_section IN ('No', 'False', 'FALSE', 'false', '0', '0.0') THEN FALSE END AS value_default_section,
        CASE WHEN r.value_workflow_state IN ('\N', '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE r.value_workflow_state END AS value_workflow_state,
        CASE WHEN regexp_full_match(r.value_created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN make_timestamp(epoch_us(try_strptime(r.value_created_at, '%Y-%m-%dT%H:%M:%S.%gZ'))) WHEN regexp_full_match(r.value_created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}[+-][0-9]{2}:[0-9]{2}') THEN make_timestamp(epoch_us(try_strptime(r.value_created_at, '%Y-%m-%d %H:%M:%S.%f%z'))) END AS value_created_at,
        CASE WHEN regexp_full_match(r.value_updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN make_timestamp(epoch_us(try_strptime(r.value_updated_at, '%Y-%m-%dT%H:%M:%S.%gZ'))) WHEN regexp_full_match(r.value_updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}[+-][0-9]{2}:[0-9]{2}') THEN make_timestamp(epoch_us(try_strptime(r.value_updated_at, '%Y-%m-%d %H:%M:%S.%f%z'))) END AS value_updated_at,
        CASE WHEN regexp_full_match(r.value_nonxlist_course_id, '[+-]?[0-9]+') THEN TRY_CAST(r.value_nonxlist_course_id AS BIGINT) END AS value_nonxlist_course_id,
        CASE WHEN regexp_full_match(r.meta_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN make_timestamp(epoch_us(try_strptime(r.meta_ts, '%Y-%m-%dT%H:%M:%S.%gZ'))) WHEN regexp_full_match(r.meta_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}[+-][0-9]{2}:[0-9]{2}') THEN make_timestamp(epoch_us(try_strptime(r.meta_ts, '%Y-%m-%d %H:%M:%S.%f%z'))) END AS meta_ts,
        r.meta_action AS meta_action_raw, r.batch, r.line
    FROM section_changes r
    WHERE TRUE
),
candidates AS (
    SELECT key_id, value_name, value_course_id, value_sis_source_id, value_integration_id, value_start_at, value_end_at, value_restrict_enrollments_to_section_dates, value_default_section, value_workflow_state, value_created_at, value_updated_at, value_nonxlist_course_id, meta_ts, NULL AS meta_action, 0 AS source, export_file AS arrival, line FROM base
    UNION ALL
    SELECT key_id, value_name, value_course_id, value_sis_source_id, value_integration_id, value_start_at, value_end_at, value_restrict_enrollments_to_section_dates, value_default_section, value_workflow_state, value_created_at, value_updated_at, value_nonxlist_course_id, meta_ts, CASE WHEN meta_action_raw IN ('\N', '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE meta_action_raw END AS meta_action, 1 AS source, batch AS arrival, line FROM changes
),
winners AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY key_id ORDER BY meta_ts DESC NULLS FIRST, source DESC, arrival DESC, line DESC
        ) AS rn
        FROM candidates
    ) WHERE rn = 1
)
SELECT key_id, value_name, value_course_id, value_sis_source_id, value_integration_id, value_start_at, value_end_at, value_restrict_enrollments_to_section_dates, value_default_section, value_workflow_state, value_created_at, value_updated_at, value_nonxlist_course_id, meta_ts, meta_action FROM winners
