-- Per table and term of the sync control table: runs, the latest run, its cursor and
-- path, and the runs of that term that have no row for the table. Repeated rows count once.
WITH c AS (SELECT DISTINCT * FROM (SELECT run_id, table_name, term_tag, make_timestamp(epoch_us(last_seen)) AS last_seen, current_path FROM sync_cursors)),
per AS (
    SELECT table_name, term_tag, count(DISTINCT run_id) AS runs, max(run_id) AS last_run_id,
        max(last_seen) AS last_seen
    FROM c GROUP BY table_name, term_tag
),
paths AS (
    SELECT per.table_name, per.term_tag, max(c.current_path) AS current_path
    FROM per JOIN c ON c.table_name = per.table_name AND c.term_tag = per.term_tag AND c.run_id = per.last_run_id
    GROUP BY per.table_name, per.term_tag
),
missed AS (
    SELECT per.table_name, per.term_tag, count(DISTINCT t.run_id) AS n
    FROM per JOIN (SELECT DISTINCT term_tag, run_id FROM c) t ON t.term_tag = per.term_tag
    WHERE NOT EXISTS (
        SELECT 1 FROM c c2
        WHERE c2.table_name = per.table_name AND c2.term_tag = per.term_tag AND c2.run_id = t.run_id
    )
    GROUP BY per.table_name, per.term_tag
)
SELECT per.table_name, per.term_tag, per.runs, per.last_run_id, per.last_seen, paths.current_path,
    coalesce(missed.n, 0) AS missed_runs
FROM per
JOIN paths USING (table_name, term_tag)
LEFT JOIN missed USING (table_name, term_tag)
