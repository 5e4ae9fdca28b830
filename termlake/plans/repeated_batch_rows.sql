-- Change batches holding a row more than once: all their rows and how many are repeats.
WITH per_batch AS (
    SELECT 'users' AS table_name, batch, count(*) AS rows FROM user_changes GROUP BY batch
    UNION ALL
    SELECT 'course_sections', batch, count(*) FROM section_changes GROUP BY batch
    UNION ALL
    SELECT 'enrollments', batch, count(*) FROM enrollment_changes GROUP BY batch
),
distinct_per_batch AS (
    SELECT 'users' AS table_name, batch, count(*) AS n FROM (SELECT DISTINCT * FROM user_changes) GROUP BY batch
    UNION ALL
    SELECT 'course_sections', batch, count(*) FROM (SELECT DISTINCT * FROM section_changes) GROUP BY batch
    UNION ALL
    SELECT 'enrollments', batch, count(*) FROM (SELECT DISTINCT * FROM enrollment_changes) GROUP BY batch
)
SELECT p.table_name, p.batch, p.rows, p.rows - d.n AS repeated_rows
FROM per_batch p JOIN distinct_per_batch d USING (table_name, batch)
WHERE p.rows > d.n
