-- Enrollment change rows typed by their schema whose change time falls in March 2024 (UTC),
-- or is null; repeats kept, with action, batch and line.
WITH t AS (
    SELECT r.key_id,
        CASE WHEN regexp_full_match(r.value_user_id, '[+-]?[0-9]+') THEN TRY_CAST(r.value_user_id AS BIGINT) END AS value_user_id,
        CASE WHEN regexp_full_match(r.value_course_id, '[+-]?[0-9]+') THEN TRY_CAST(r.value_course_id AS BIGINT) END AS value_course_id,
        CASE WHEN regexp_full_match(r.value_course_section_id, '[+-]?[0-9]+') THEN TRY_CAST(r.value_course_section_id AS BIGINT) END AS value_course_section_id,
        CASE WHEN regexp_full_match(r.value_root_account_id, '[+-]?[0-9]+') THEN TRY_CAST(r.value_root_account_id AS BIGINT) END AS value_root_account_id,
        CASE WHEN regexp_full_match(r.value_role_id, '[+-]?[0-9]+') THEN TRY_CAST(r.value_role_id AS BIGINT) END AS value_role_id,
        CASE WHEN r.value_type IN ('\N', '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE r.value_type END AS value_type,
        CASE WHEN r.value_workflow_state IN ('\N', '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE r.value_workflow_state END AS value_workflow_state,
        CASE WHEN regexp_full_match(r.value_created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN make_timestamp(epoch_us(try_strptime(r.value_created_at, '%Y-%m-%dT%H:%M:%S.%gZ'))) WHEN regexp_full_match(r.value_created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}[+-][0-9]{2}:[0-9]{2}') THEN make_timestamp(epoch_us(try_strptime(r.value_created_at, '%Y-%m-%d %H:%M:%S.%f%z'))) END AS value_created_at,
        CASE WHEN regexp_full_match(r.value_updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN make_timestamp(epoch_us(try_strptime(r.value_updated_at, '%Y-%m-%dT%H:%M:%S.%gZ'))) WHEN regexp_full_match(r.value_updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}[+-][0-9]{2}:[0-9]{2}') THEN make_timestamp(epoch_us(try_strptime(r.value_updated_at, '%Y-%m-%d %H:%M:%S.%f%z'))) END AS value_updated_at,
        CASE WHEN regexp_full_match(r.value_start_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN make_timestamp(epoch_us(try_strptime(r.value_start_at, '%Y-%m-%dT%H:%M:%S.%gZ'))) WHEN regexp_full_match(r.value_start_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}[+-][0-9]{2}:[0-9]{2}') THEN make_timestamp(epoch_us(try_strptime(r.value_start_at, '%Y-%m-%d %H:%M:%S.%f%z'))) END AS value_start_at,
        CASE WHEN regexp_full_match(r.value_end_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN make_timestamp(epoch_us(try_strptime(r.value_end_at, '%Y-%m-%dT%H:%M:%S.%gZ'))) WHEN regexp_full_match(r.value_end_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}[+-][0-9]{2}:[0-9]{2}') THEN make_timestamp(epoch_us(try_strptime(r.value_end_at, '%Y-%m-%d %H:%M:%S.%f%z'))) END AS value_end_at,
        CASE WHEN regexp_full_match(r.value_completed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN make_timestamp(epoch_us(try_strptime(r.value_completed_at, '%Y-%m-%dT%H:%M:%S.%gZ'))) WHEN regexp_full_match(r.value_completed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}[+-][0-9]{2}:[0-9]{2}') THEN make_timestamp(epoch_us(try_strptime(r.value_completed_at, '%Y-%m-%d %H:%M:%S.%f%z'))) END AS value_completed_at,
        CASE WHEN regexp_full_match(r.value_last_activity_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN make_timestamp(epoch_us(try_strptime(r.value_last_activity_at, '%Y-%m-%dT%H:%M:%S.%gZ'))) WHEN regexp_full_match(r.value_last_activity_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}[+-][0-9]{2}:[0-9]{2}') THEN make_timestamp(epoch_us(try_strptime(r.value_last_activity_at, '%Y-%m-%d %H:%M:%S.%f%z'))) END AS value_last_activity_at,
        CASE WHEN regexp_full_match(r.value_total_activity_time, '[+-]?[0-9]+') THEN TRY_CAST(r.value_total_activity_time AS BIGINT) END AS value_total_activity_time,
        CASE WHEN r.value_limit_privileges_to_course_section IN ('Yes', 'True', 'TRUE', 'true', '1', '1.0') THEN TRUE WHEN r.value_limit_privileges_to_course_section IN ('No', 'False', 'FALSE', 'false', '0', '0.0') THEN FALSE END AS value_limit_privileges_to_course_section,
        CASE WHEN r.value_computed_current_score NOT IN ('\N', '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AND regexp_full_match(r.value_computed_current_score, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(r.value_computed_current_score AS DOUBLE) END AS value_computed_current_score,
        CASE WHEN regexp_full_match(r.value_sis_pseudonym_id, '[+-]?[0-9]+') THEN TRY_CAST(r.value_sis_pseudonym_id AS BIGINT) END AS value_sis_pseudonym_id,
        CASE WHEN regexp_full_match(r.meta_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN make_timestamp(epoch_us(try_strptime(r.meta_ts, '%Y-%m-%dT%H:%M:%S.%gZ'))) WHEN regexp_full_match(r.meta_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}[+-][0-9]{2}:[0-9]{2}') THEN make_timestamp(epoch_us(try_strptime(r.meta_ts, '%Y-%m-%d %H:%M:%S.%f%z'))) END AS meta_ts,
        r.meta_action AS meta_action_raw, r.batch, r.line
    FROM enrollment_changes r
)
SELECT key_id, value_user_id, value_course_id, value_course_section_id, value_root_account_id, value_role_id, value_type, value_workflow_state, value_created_at, value_updated_at, value_start_at, value_end_at, value_completed_at, value_last_activity_at, value_total_activity_time, value_limit_privileges_to_course_section, value_computed_current_score, value_sis_pseudonym_id, meta_ts, CASE WHEN meta_action_raw IN ('\N', '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE meta_action_raw END AS meta_action, batch, line FROM t
WHERE meta_ts IS NULL OR (meta_ts >= TIMESTAMP '2024-03-01 00:00:00' AND meta_ts < TIMESTAMP '2024-04-01 00:00:00')
