-- Row and column counts of each stage of the enrollment merge: the snapshot, the change
-- rows, their union and the merged result (one row per key). Columns exclude export_file,
-- batch and line; the last three stages add meta_action.
SELECT 'base' AS stage, (SELECT count(*) FROM enrollment_snapshot) AS rows, 19 AS columns
UNION ALL
SELECT 'changes', (SELECT count(*) FROM enrollment_changes), 20
UNION ALL
SELECT 'union', (SELECT count(*) FROM enrollment_snapshot) + (SELECT count(*) FROM enrollment_changes), 20
UNION ALL
SELECT 'result', (SELECT count(DISTINCT key_id) FROM (SELECT key_id FROM enrollment_snapshot UNION ALL SELECT key_id FROM enrollment_changes)), 20
