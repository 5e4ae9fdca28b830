-- Per table, kind, value column and null token other than the export's own: how many
-- cells the null rule erases.
WITH cells AS (
    SELECT 'users' AS table_name, 'snapshot' AS kind, column_name, token
    FROM (UNPIVOT user_snapshot ON value_name, value_sortable_name, value_short_name, value_workflow_state, value_created_at, value_updated_at, value_deleted_at, value_time_zone, value_locale, value_uuid, value_avatar_image_url, value_school_position, value_public, value_merge_data, value_preferences, value_pronouns INTO NAME column_name VALUE token)
    UNION ALL
    SELECT 'users' AS table_name, 'changes' AS kind, column_name, token
    FROM (UNPIVOT user_changes ON value_name, value_sortable_name, value_short_name, value_workflow_state, value_created_at, value_updated_at, value_deleted_at, value_time_zone, value_locale, value_uuid, value_avatar_image_url, value_school_position, value_public, value_merge_data, value_preferences, value_pronouns INTO NAME column_name VALUE token)
    UNION ALL
    SELECT 'course_sections' AS table_name, 'snapshot' AS kind, column_name, token
    FROM (UNPIVOT section_snapshot ON value_name, value_course_id, value_sis_source_id, value_integration_id, value_start_at, value_end_at, value_restrict_enrollments_to_section_dates, value_default_section, value_workflow_state, value_created_at, value_updated_at, value_nonxlist_course_id INTO NAME column_name VALUE token)
    UNION ALL
    SELECT 'course_sections' AS table_name, 'changes' AS kind, column_name, token
    FROM (UNPIVOT section_changes ON value_name, value_course_id, value_sis_source_id, value_integration_id, value_start_at, value_end_at, value_restrict_enrollments_to_section_dates, value_default_section, value_workflow_state, value_created_at, value_updated_at, value_nonxlist_course_id INTO NAME column_name VALUE token)
    UNION ALL
    SELECT 'enrollments' AS table_name, 'snapshot' AS kind, column_name, token
    FROM (UNPIVOT enrollment_snapshot ON value_user_id, value_course_id, value_course_section_id, value_root_account_id, value_role_id, value_type, value_workflow_state, value_created_at, value_updated_at, value_start_at, value_end_at, value_completed_at, value_last_activity_at, value_total_activity_time, value_limit_privileges_to_course_section, value_computed_current_score, value_sis_pseudonym_id INTO NAME column_name VALUE token)
    UNION ALL
    SELECT 'enrollments' AS table_name, 'changes' AS kind, column_name, token
    FROM (UNPIVOT enrollment_changes ON value_user_id, value_course_id, value_course_section_id, value_root_account_id, value_role_id, value_type, value_workflow_state, value_created_at, value_updated_at, value_start_at, value_end_at, value_completed_at, value_last_activity_at, value_total_activity_time, value_limit_privileges_to_course_section, value_computed_current_score, value_sis_pseudonym_id INTO NAME column_name VALUE token)
)
SELECT table_name, kind, column_name, token, count(*) AS cells
FROM cells
WHERE token IN ('', 'NA', 'N/A', 'n/a', '#NA', '#N/A', '#N/A N/A', '<NA>', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
GROUP BY table_name, kind, column_name, token
