-- The users table after its whole change feed: per key_id the winning row, whole. Cells are typed as the export schema
-- declares them (null tokens and cells failing their type become null). The winner has
-- the greatest change time, a null time counting as latest; ties go to change rows, then
-- the later batch or export file, then the larger line. Deletes stay as rows.
WITH base AS (
    SELECT r.key_id,
        CASE WHEN r.value_name IN ('\N', '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE r.value_name END AS value_name,
        CASE WHEN r.value_sortable_name IN ('\N', '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE r.value_sortable_name END AS value_sortable_name,
        CASE WHEN r.value_short_name IN ('\N', '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE r.value_short_name END AS value_short_name,
        CASE WHEN r.value_workflow_state IN ('\N', '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE r.value_workflow_state END AS value_workflow_state,
        CASE WHEN regexp_full_match(r.value_created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN make_timestamp(epoch_us(try_strptime(r.value_created_at, '%Y-%m-%dT%H:%M:%S.%gZ'))) WHEN regexp_full_match(r.value_created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}[+-][0-9]{2}:[0-9]{2}') THEN make_timestamp(epoch_us(try_strptime(r.value_created_at, '%Y-%m-%d %H:%M:%S.%f%z'))) END AS value_created_at,
        CASE WHEN regexp_full_match(r.value_updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN make_timestamp(epoch_us(try_strptime(r.value_updated_at, '%Y-%m-%dT%H:%M:%S.%gZ'))) WHEN regexp_full_match(r.value_updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}[+-][0-9]{2}:[0-9]{2}') THEN make_timestamp(epoch_us(try_strptime(r.value_updated_at, '%Y-%m-%d %H:%M:%S.%f%z'))) END AS value_updated_at,
        CASE WHEN regexp_full_match(r.value_deleted_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN make_timestamp(epoch_us(try_strptime(r.value_deleted_at, '%Y-%m-%dT%H:%M:%S.%gZ'))) WHEN regexp_full_match(r.value_deleted_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}[+-][0-9]{2}:[0-9]{2}') THEN make_timestamp(epoch_us(try_strptime(r.value_deleted_at, '%Y-%m-%d %H:%M:%S.%f%z'))) END AS value_deleted_at,
        CASE WHEN r.value_time_zone IN ('\N', '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE r.value_time_zone END AS value_time_zone,
        CASE WHEN r.value_locale IN ('\N', '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE r.value_locale END AS value_locale,
        CASE WHEN r.value_uuid IN ('\N', '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE r.value_uuid END AS value_uuid,
        CASE WHEN r.value_avatar_image_url IN ('\N', '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE r.value_avatar_image_url END AS value_avatar_image_url,
        CASE WHEN regexp_full_match(r.value_school_position, '[+-]?[0-9]+') THEN TRY_CAST(r.value_school_position AS BIGINT) END AS value_school_position,
        CASE WHEN r.value_public IN ('Yes', 'True', 'TRUE', 'true', '1', '1.0') THEN TRUE WHEN r.value_public IN ('No', 'False', 'FALSE', 'false', '0', '0.0') THEN FALSE END AS value_public,
        CASE WHEN r.value_merge_data IN ('\N', '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE r.value_merge_data END AS value_merge_data,
        CASE WHEN r.value_preferences IN ('\N', '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE r.value_preferences END AS value_preferences,
        CASE WHEN r.value_pronouns IN ('\N', '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE r.value_pronouns END AS value_pronouns,
        CASE WHEN regexp_full_match(r.meta_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN make_timestamp(epoch_us(try_strptime(r.meta_ts, '%Y-%m-%dT%H:%M:%S.%gZ'))) WHEN regexp_full_match(r.meta_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}[+-][0-9]{2}:[0-9]{2}') THEN make_timestamp(epoch_us(try_strptime(r.meta_ts, '%Y-%m-%d %H:%M:%S.%f%z'))) END AS meta_ts,
        r.export_file, r.line
    FROM user_snapshot r
),
changes AS (
    SELECT r.key_id,
        CASE WHEN r.value_name IN ('\N', '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE r.value_name END AS value_name,
        CASE WHEN r.value_sortable_name IN ('\N', '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE r.value_sortable_name END AS value_sortable_name,
        CASE WHEN r.value_short_name IN ('\N', '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE r.value_short_name END AS value_short_name,
        CASE WHEN r.value_workflow_state IN ('\N', '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE r.value_workflow_state END AS value_workflow_state,
        CASE WHEN regexp_full_match(r.value_created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN make_timestamp(epoch_us(try_strptime(r.value_created_at, '%Y-%m-%dT%H:%M:%S.%gZ'))) WHEN regexp_full_match(r.value_created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}[+-][0-9]{2}:[0-9]{2}') THEN make_timestamp(epoch_us(try_strptime(r.value_created_at, '%Y-%m-%d %H:%M:%S.%f%z'))) END AS value_created_at,
        CASE WHEN regexp_full_match(r.value_updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN make_timestamp(epoch_us(try_strptime(r.value_updated_at, '%Y-%m-%dT%H:%M:%S.%gZ'))) WHEN regexp_full_match(r.value_updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}[+-][0-9]{2}:[0-9]{2}') THEN make_timestamp(epoch_us(try_strptime(r.value_updated_at, '%Y-%m-%d %H:%M:%S.%f%z'))) END AS value_updated_at,
        CASE WHEN regexp_full_match(r.value_deleted_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN make_timestamp(epoch_us(try_strptime(r.value_deleted_at, '%Y-%m-%dT%H:%M:%S.%gZ'))) WHEN regexp_full_match(r.value_deleted_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}[+-][0-9]{2}:[0-9]{2}') THEN make_timestamp(epoch_us(try_strptime(r.value_deleted_at, '%Y-%m-%d %H:%M:%S.%f%z'))) END AS value_deleted_at,
        CASE WHEN r.value_time_zone IN ('\N', '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE r.value_time_zone END AS value_time_zone,
        CASE WHEN r.value_locale IN ('\N', '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE r.value_locale END AS value_locale,
        CASE WHEN r.value_uuid IN ('\N', '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE r.value_uuid END AS value_uuid,
        CASE WHEN r.value_avatar_image_url IN ('\N', '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE r.value_avatar_image_url END AS value_avatar_image_url,
        CASE WHEN regexp_full_match(r.value_school_position, '[+-]?[0-9]+') THEN TRY_CAST(r.value_school_position AS BIGINT) END AS value_school_position,
        CASE WHEN r.value_public IN ('Yes', 'True', 'TRUE', 'true', '1', '1.0') THEN TRUE WHEN r.value_public IN ('No', 'False', 'FALSE', 'false', '0', '0.0') THEN FALSE END AS value_public,
        CASE WHEN r.value_merge_data IN ('\N', '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE r.value_merge_data END AS value_merge_data,
        CASE WHEN r.value_preferences IN ('\N', '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE r.value_preferences END AS value_preferences,
        CASE WHEN r.value_pronouns IN ('\N', '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE r.value_pronouns END AS value_pronouns,
        CASE WHEN regexp_full_match(r.meta_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN make_timestamp(epoch_us(try_strptime(r.meta_ts, '%Y-%m-%dT%H:%M:%S.%gZ'))) WHEN regexp_full_match(r.meta_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}[+-][0-9]{2}:[0-9]{2}') THEN make_timestamp(epoch_us(try_strptime(r.meta_ts, '%Y-%m-%d %H:%M:%S.%f%z'))) END AS meta_ts,
        r.meta_action AS meta_action_raw, r.batch, r.line
    FROM user_changes r
    WHERE TRUE
),
candidates AS (
    SELECT key_id, value_name, value_sortable_name, value_short_name, value_workflow_state, value_created_at, value_updated_at, value_deleted_at, value_time_zone, value_locale, value_uuid, value_avatar_image_url, value_school_position, value_public, value_merge_data, value_preferences, value_pronouns, meta_ts, NULL AS meta_action, 0 AS source, export_file AS arrival, line FROM base
    UNION ALL
    SELECT key_id, value_name, value_sortable_name, value_short_name, value_workflow_state, value_created_at, value_updated_at, value_deleted_at, value_time_zone, value_locale, value_uuid, value_avatar_image_url, value_school_position, value_public, value_merge_data, value_preferences, value_pronouns, meta_ts, CASE WHEN meta_action_raw IN ('\N', '', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE meta_action_raw END AS meta_action, 1 AS source, batch AS arrival, line FROM changes
),
winners AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY key_id ORDER BY meta_ts DESC NULLS FIRST, source DESC, arrival DESC, line DESC
        ) AS rn
        FROM candidates
    ) WHERE rn = 1
)
SELECT key_id, value_name, value_sortable_name, value_short_name, value_workflow_state, value_created_at, value_updated_at, value_deleted_at, value_time_zone, value_locale, value_uuid, value_avatar_image_url, value_school_position, value_public, value_merge_data, value_preferences, value_pronouns, meta_ts, meta_action FROM winners
