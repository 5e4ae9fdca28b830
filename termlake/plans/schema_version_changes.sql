-- Value columns added, removed or retyped from each schema version of a table to the next.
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
pairs AS (
    SELECT table_name, version AS from_version,
        lead(version) OVER (PARTITION BY table_name ORDER BY version) AS to_version
    FROM (SELECT DISTINCT table_name, version FROM (SELECT schema_id, table_name, version, make_timestamp(epoch_us(fetched_at)) AS fetched_at, schema_json FROM export_schemas))
),
old AS (SELECT p.*, c.column_name, c.spark_type FROM pairs p JOIN typed_cols c ON c.table_name = p.table_name AND c.version = p.from_version WHERE p.to_version IS NOT NULL),
new AS (SELECT p.*, c.column_name, c.spark_type FROM pairs p JOIN typed_cols c ON c.table_name = p.table_name AND c.version = p.to_version WHERE p.to_version IS NOT NULL)
SELECT coalesce(o.table_name, n.table_name) AS table_name, coalesce(o.from_version, n.from_version) AS from_version,
    coalesce(o.to_version, n.to_version) AS to_version, coalesce(o.column_name, n.column_name) AS column_name,
    CASE WHEN o.column_name IS NULL THEN 'added' WHEN n.column_name IS NULL THEN 'removed' ELSE 'retyped' END AS change,
    o.spark_type AS old_type, n.spark_type AS new_type
FROM old o FULL JOIN new n
    ON o.table_name = n.table_name AND o.from_version = n.from_version AND o.column_name = n.column_name
WHERE o.column_name IS NULL OR n.column_name IS NULL OR o.spark_type <> n.spark_type
