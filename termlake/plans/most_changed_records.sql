-- The ten records of each replicated table with the most change rows (repeats included),
-- ties to the smaller key.
WITH counts AS (
    SELECT 'users' AS table_name, key_id, count(*) AS rows FROM user_changes GROUP BY key_id
    UNION ALL
    SELECT 'course_sections', key_id, count(*) FROM section_changes GROUP BY key_id
    UNION ALL
    SELECT 'enrollments', key_id, count(*) FROM enrollment_changes GROUP BY key_id
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY table_name ORDER BY rows DESC, key_id) AS INTEGER) AS rank
    FROM counts
)
SELECT table_name, rank, key_id, rows FROM ranked WHERE rank <= 10
