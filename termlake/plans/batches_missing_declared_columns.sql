-- Change batches in which a value column that their schema version declares is null in
-- every row. A batch's version is the latest fetched by its landing time, else the lowest.
WITH props AS (
    SELECT table_name, version, fetched_at, schema_json,
        json_keys(schema_json, '$.properties.value.properties') AS fields
    FROM (SELECT schema_id, table_name, version, make_timestamp(epoch_us(fetched_at)) AS fetched_at, schema_json FROM export_schemas)
),
value_cols AS (
    SELECT table_name, version, fetched_at, i + 1 AS position, 'value_' || fields[i] AS column_name,
        json_extract_string(schema_json, '$.properties.value.properties."' || fields[i] || '".type') AS kind,
        json_extract_string(schema_json, '$.properties.value.properties."' || fields[i] || '".format') AS fmt
    FROM props, range(1, len(fields) + 1) AS r(i)
),
typed_cols AS (
    SELECT *,
        CASE WHEN kind IS NULL THEN 'none' WHEN fmt IS NOT NULL THEN kind || '/' || fmt ELSE kind END AS declared,
        CASE WHEN kind = 'integer' THEN 'bigint' WHEN kind = 'number' THEN 'double' WHEN kind = 'boolean' THEN 'boolean'
             WHEN kind = 'string' AND fmt = 'date-time' THEN 'timestamp' ELSE 'string' END AS spark_type
    FROM value_cols
),
absent AS (
    SELECT 'users' AS table_name, batch, column_name, is_absent FROM (
        UNPIVOT (SELECT batch, bool_and(value_name IS NULL) AS value_name, bool_and(value_sortable_name IS NULL) AS value_sortable_name, bool_and(value_short_name IS NULL) AS value_short_name, bool_and(value_workflow_state IS NULL) AS value_workflow_state, bool_and(value_created_at IS NULL) AS value_created_at, bool_and(value_updated_at IS NULL) AS value_updated_at, bool_and(value_deleted_at IS NULL) AS value_deleted_at, bool_and(value_time_zone IS NULL) AS value_time_zone, bool_and(value_locale IS NULL) AS value_locale, bool_and(value_uuid IS NULL) AS value_uuid, bool_and(value_avatar_image_url IS NULL) AS value_avatar_image_url, bool_and(value_school_position IS NULL) AS value_school_position, bool_and(value_public IS NULL) AS value_public, bool_and(value_merge_data IS NULL) AS value_merge_data, bool_and(value_preferences IS NULL) AS value_preferences, bool_and(value_pronouns IS NULL) AS value_pronouns FROM user_changes GROUP BY batch)
        ON value_name, value_sortable_name, value_short_name, value_workflow_state, value_created_at, value_updated_at, value_deleted_at, value_time_zone, value_locale, value_uuid, value_avatar_image_url, value_school_position, value_public, value_merge_data, value_preferences, value_pronouns INTO NAME column_name VALUE is_absent
    )
    UNION ALL
    SELECT 'course_sections' AS table_name, batch, column_name, is_absent FROM (
        UNPIVOT (SELECT batch, bool_and(value_name IS NULL) AS value_name, bool_and(value_course_id IS NULL) AS value_course_id, bool_and(value_sis_source_id IS NULL) AS value_sis_source_id, bool_and(value_integration_id IS NULL) AS value_integration_id, bool_and(value_start_at IS NULL) AS value_start_at, bool_and(value_end_at IS NULL) AS value_end_at, bool_and(value_restrict_enrollments_to_section_dates IS NULL) AS value_restrict_enrollments_to_section_dates, bool_and(value_default_section IS NULL) AS value_default_section, bool_and(value_workflow_state IS NULL) AS value_workflow_state, bool_and(value_created_at IS NULL) AS value_created_at, bool_and(value_updated_at IS NULL) AS value_updated_at, bool_and(value_nonxlist_course_id IS NULL) AS value_nonxlist_course_id FROM section_changes GROUP BY batch)
        ON value_name, value_course_id, value_sis_source_id, value_integration_id, value_start_at, value_end_at, value_restrict_enrollments_to_section_dates, value_default_section, value_workflow_state, value_created_at, value_updated_at, value_nonxlist_course_id INTO NAME column_name VALUE is_absent
    )
    UNION ALL
    SELECT 'enrollments' AS table_name, batch, column_name, is_absent FROM (
        UNPIVOT (SELECT batch, bool_and(value_user_id IS NULL) AS value_user_id, bool_and(value_course_id IS NULL) AS value_course_id, bool_and(value_course_section_id IS NULL) AS value_course_section_id, bool_and(value_root_account_id IS NULL) AS value_root_account_id, bool_and(value_role_id IS NULL) AS value_role_id, bool_and(value_type IS NULL) AS value_type, bool_and(value_workflow_state IS NULL) AS value_workflow_state, bool_and(value_created_at IS NULL) AS value_created_at, bool_and(value_updated_at IS NULL) AS value_updated_at, bool_and(value_start_at IS NULL) AS value_start_at, bool_and(value_end_at IS NULL) AS value_end_at, bool_and(value_completed_at IS NULL) AS value_completed_at, bool_and(value_last_activity_at IS NULL) AS value_last_activity_at, bool_and(value_total_activity_time IS NULL) AS value_total_activity_time, bool_and(value_limit_privileges_to_course_section IS NULL) AS value_limit_privileges_to_course_section, bool_and(value_computed_current_score IS NULL) AS value_computed_current_score, bool_and(value_sis_pseudonym_id IS NULL) AS value_sis_pseudonym_id FROM enrollment_changes GROUP BY batch)
        ON value_user_id, value_course_id, value_course_section_id, value_root_account_id, value_role_id, value_type, value_workflow_state, value_created_at, value_updated_at, value_start_at, value_end_at, value_completed_at, value_last_activity_at, value_total_activity_time, value_limit_privileges_to_course_section, value_computed_current_score, value_sis_pseudonym_id INTO NAME column_name VALUE is_absent
    )
),
batch_versions AS (
    SELECT a.table_name, a.batch, coalesce(
        (SELECT max_by(s.version, s.fetched_at) FROM (SELECT schema_id, table_name, version, make_timestamp(epoch_us(fetched_at)) AS fetched_at, schema_json FROM export_schemas) s
         WHERE s.table_name = a.table_name
           AND s.fetched_at <= CAST(strptime(substr(a.batch, 1, 16), '%Y%m%dT%H%M%SZ') AS TIMESTAMP)),
        (SELECT min(s.version) FROM (SELECT schema_id, table_name, version, make_timestamp(epoch_us(fetched_at)) AS fetched_at, schema_json FROM export_schemas) s WHERE s.table_name = a.table_name)) AS schema_version
    FROM (SELECT DISTINCT table_name, batch FROM absent) a
)
SELECT a.table_name, a.batch, a.column_name, v.schema_version
FROM absent a
JOIN batch_versions v USING (table_name, batch)
JOIN typed_cols c ON c.table_name = a.table_name AND c.version = v.schema_version AND c.column_name = a.column_name
WHERE a.is_absent
