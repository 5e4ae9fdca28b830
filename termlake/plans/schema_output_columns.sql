-- Per schema version: its output columns in order, key_id first and meta_ts last, with the
-- declared type and the Spark type each is read as.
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
)
SELECT table_name, version, 1 AS position, 'key_id' AS column_name, 'integer/int64' AS declared, 'bigint' AS spark_type FROM props
UNION ALL
SELECT table_name, version, CAST(position AS INTEGER), column_name, declared, spark_type FROM typed_cols
UNION ALL
SELECT table_name, version, CAST(len(fields) + 2 AS INTEGER), 'meta_ts', 'string/date-time', 'timestamp' FROM props
