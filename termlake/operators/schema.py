"""Table schemas: from a JSON Schema document to typed columns.

A replicated table's schema lists its record fields under ``properties.value.properties``.
The output columns are ``key_id``, then ``value_<field>`` in document order, then
``meta_ts``; change batches add ``meta_action``. How a declaration maps to a Spark type:

- ``integer`` with any format or none: ``bigint``, exact to all digits;
- ``number``: ``double``;
- ``boolean``: ``boolean``;
- ``string`` with format ``date-time``: ``timestamp``;
- anything else (other string formats, ``object``, ``array``, no type): ``string``,
  kept exactly as exported.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termlake.columns import ACTION, KEY, TS, q
from termlake.functions.nulls import NULL_TOKENS, null_if_token
from termlake.functions.parsing import (
    parse_boolean,
    parse_integer,
    parse_number,
    parse_timestamp,
)


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    declared: str
    spark_type: str


def declared_text(prop: dict) -> str:
    """A short text of a property's declaration, such as ``string/date-time``."""
    kind = prop.get("type")
    if kind is None:
        return "none"
    if isinstance(kind, list):
        kind = "|".join(str(k) for k in kind)
    fmt = prop.get("format")
    return f"{kind}/{fmt}" if fmt else str(kind)


def spark_type_of(prop: dict) -> str:
    kind = prop.get("type")
    if kind == "integer":
        return "bigint"
    if kind == "number":
        return "double"
    if kind == "boolean":
        return "boolean"
    if kind == "string" and prop.get("format") == "date-time":
        return "timestamp"
    return "string"


def columns_of(schema_json: str) -> list[ColumnSpec]:
    """Output columns of a table schema document, in order (actions not included)."""
    doc = json.loads(schema_json)
    fields = doc.get("properties", {}).get("value", {}).get("properties", {})
    cols = [ColumnSpec(KEY, "integer/int64", "bigint")]
    for field, prop in fields.items():
        cols.append(ColumnSpec(f"value_{field}", declared_text(prop), spark_type_of(prop)))
    cols.append(ColumnSpec(TS, "string/date-time", "timestamp"))
    return cols


_PROPS = "struct<properties: struct<value: struct<properties: map<string, string>>>>"


def _spark_type_expr(kind: Column, fmt: Column) -> Column:
    return (
        F.when(kind == "integer", F.lit("bigint"))
        .when(kind == "number", F.lit("double"))
        .when(kind == "boolean", F.lit("boolean"))
        .when((kind == "string") & (fmt == "date-time"), F.lit("timestamp"))
        .otherwise(F.lit("string"))
    )


def schema_columns(schemas: DataFrame) -> DataFrame:
    """One row per schema version and output column, with its declared and Spark type.

    The properties are read into a map, which keeps document order, and expanded with
    native JSON functions.
    """
    props = F.from_json("schema_json", _PROPS)["properties"]["value"]["properties"]
    fields = schemas.select(
        "table_name", "version", F.posexplode_outer(F.map_entries(props)).alias("pos", "e")
    )
    kind = F.get_json_object(F.col("e.value"), "$.type")
    fmt = F.get_json_object(F.col("e.value"), "$.format")
    declared = F.when(kind.isNull(), F.lit("none")).when(
        fmt.isNotNull(), F.concat(kind, F.lit("/"), fmt)
    ).otherwise(kind)
    values = fields.where(F.col("e").isNotNull()).select(
        "table_name",
        "version",
        (F.col("pos") + 2).cast("int").alias("position"),
        F.concat(F.lit("value_"), F.col("e.key")).alias("column_name"),
        declared.alias("declared"),
        _spark_type_expr(kind, fmt).alias("spark_type"),
    )
    counts = fields.groupBy("table_name", "version").agg(
        F.count("e").cast("int").alias("n")
    )
    keys = counts.select(
        "table_name",
        "version",
        F.lit(1).alias("position"),
        F.lit(KEY).alias("column_name"),
        F.lit("integer/int64").alias("declared"),
        F.lit("bigint").alias("spark_type"),
    )
    ts = counts.select(
        "table_name",
        "version",
        (F.col("n") + 2).cast("int").alias("position"),
        F.lit(TS).alias("column_name"),
        F.lit("string/date-time").alias("declared"),
        F.lit("timestamp").alias("spark_type"),
    )
    return keys.unionByName(values).unionByName(ts)


def latest_schema(schemas: DataFrame, table_name: str) -> list[ColumnSpec]:
    """Columns of the highest schema version of ``table_name``."""
    row = (
        schemas.where(F.col("table_name") == table_name)
        .orderBy(F.col("version").desc())
        .select("schema_json")
        .first()
    )
    if row is None:
        raise ValueError(f"no schema for table {table_name!r}")
    return columns_of(row["schema_json"])


def schema_at(schemas: DataFrame, table_name: str, version: int) -> list[ColumnSpec]:
    row = (
        schemas.where((F.col("table_name") == table_name) & (F.col("version") == version))
        .select("schema_json")
        .first()
    )
    if row is None:
        raise ValueError(f"no schema {version} for table {table_name!r}")
    return columns_of(row["schema_json"])


def typed_cell(cell: Column, spark_type: str, tokens=NULL_TOKENS) -> tuple[Column, Column]:
    """Typed value and bad flag of a raw cell declared as ``spark_type``."""
    cell = null_if_token(cell.cast("string"), tokens)
    if spark_type == "bigint":
        return parse_integer(cell)
    if spark_type == "double":
        return parse_number(cell)
    if spark_type == "boolean":
        return parse_boolean(cell)
    if spark_type == "timestamp":
        return parse_timestamp(cell)
    return cell, F.lit(False)


def apply_schema(
    raw: DataFrame,
    columns: list[ColumnSpec],
    on_error: str = "null",
    keep: tuple[str, ...] = (),
    with_action: bool | None = None,
    tokens=NULL_TOKENS,
) -> DataFrame:
    """Type a table of raw text cells by its schema columns.

    Columns bind by name. A declared column missing from ``raw`` becomes a typed null.
    ``meta_action`` is kept as text when present (or forced with ``with_action``); the
    landing columns named in ``keep`` follow unchanged. A cell that fails its type is null
    (``on_error="null"``) or stops the job (``on_error="raise"``).
    """
    if on_error not in ("null", "raise"):
        raise ValueError("on_error must be 'null' or 'raise'")
    present = set(raw.columns)
    out = []
    for spec in columns:
        if spec.name == KEY and KEY in present and dict(raw.dtypes)[KEY] in ("bigint", "int"):
            out.append(q(KEY).cast("bigint").alias(KEY))
            continue
        if spec.name not in present:
            out.append(F.lit(None).cast(spec.spark_type).alias(spec.name))
            continue
        value, bad = typed_cell(q(spec.name), spec.spark_type, tokens)
        if on_error == "raise":
            value = F.when(
                bad,
                F.raise_error(F.concat(F.lit(f"bad {spec.spark_type} in {spec.name}: "), q(spec.name))),
            ).otherwise(value)
        out.append(value.cast(spec.spark_type).alias(spec.name))
    if with_action is None:
        with_action = ACTION in present
    if with_action:
        action = null_if_token(q(ACTION), tokens) if ACTION in present else F.lit(None)
        out.append(action.cast("string").alias(ACTION))
    for n in keep:
        if n in present:
            out.append(q(n))
    return raw.select(*out)


def bad_cells(raw: DataFrame, columns: list[ColumnSpec], source_col: str) -> DataFrame:
    """Cells that are not null after null tokens and fail their declared type.

    One row per failing cell: ``source`` (the export file or batch), ``line``, ``key_id``,
    ``column_name`` and the raw ``cell``. Text columns never fail.
    """
    checks = []
    present = set(raw.columns)
    for spec in columns:
        if spec.spark_type == "string" or spec.name not in present:
            continue
        if spec.name == KEY and dict(raw.dtypes)[KEY] != "string":
            continue
        _, bad = typed_cell(q(spec.name), spec.spark_type)
        checks.append(
            F.when(bad, F.struct(F.lit(spec.name).alias("column_name"), q(spec.name).cast("string").alias("cell")))
        )
    if not checks:
        return raw.sparkSession.createDataFrame(
            [], "source string, line bigint, key_id bigint, column_name string, cell string"
        )
    failing = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (
        raw.select(
            q(source_col).alias("source"), q("line").alias("line"), q(KEY).alias(KEY), failing.alias("bad")
        )
        .where(F.size("bad") > 0)
        .select("source", "line", KEY, F.explode("bad").alias("b"))
        .select("source", "line", KEY, "b.column_name", "b.cell")
    )


def schema_drift(schemas: DataFrame) -> DataFrame:
    """Value columns added, removed or retyped between consecutive schema versions."""
    from pyspark.sql import Window

    cols = schema_columns(schemas).where(F.col("column_name").startswith("value_"))
    versions = schemas.select("table_name", "version").distinct()
    w = Window.partitionBy("table_name").orderBy("version")
    pairs = versions.select(
        "table_name",
        F.col("version").alias("from_version"),
        F.lead("version").over(w).alias("to_version"),
    ).where(F.col("to_version").isNotNull())
    old = cols.select(
        "table_name", F.col("version").alias("from_version"), "column_name", F.col("spark_type").alias("old_type")
    )
    new = cols.select(
        "table_name", F.col("version").alias("to_version"), "column_name", F.col("spark_type").alias("new_type")
    )
    left = pairs.join(old, ["table_name", "from_version"])
    right = pairs.join(new, ["table_name", "to_version"])
    both = left.join(right, ["table_name", "from_version", "to_version", "column_name"], "full")
    change = (
        F.when(F.col("old_type").isNull(), F.lit("added"))
        .when(F.col("new_type").isNull(), F.lit("removed"))
        .when(F.col("old_type") != F.col("new_type"), F.lit("retyped"))
    )
    return both.select(
        "table_name", "from_version", "to_version", "column_name", change.alias("change"), "old_type", "new_type"
    ).where(F.col("change").isNotNull())


def empty_typed(spark: SparkSession, columns: list[ColumnSpec], with_action: bool) -> DataFrame:
    fields = [f"`{c.name}` {c.spark_type}" for c in columns]
    if with_action:
        fields.append(f"`{ACTION}` string")
    return spark.createDataFrame([], ", ".join(fields))


def batch_schema_versions(batches: DataFrame, schemas: DataFrame) -> DataFrame:
    """The schema version in force for each (table, batch, landed): the version of that
    table fetched last at or before the landing, else its lowest version."""
    versions = schemas.select("table_name", "version", "fetched_at")
    # One row per fetched schema version: bounded by tables times versions, not by rows.
    cand = batches.join(F.broadcast(versions), "table_name")
    fits = F.col("fetched_at") <= F.col("landed")
    return cand.groupBy("table_name", "batch").agg(
        F.coalesce(
            F.max_by(F.when(fits, F.col("version")), F.when(fits, F.col("fetched_at"))),
            F.min("version"),
        ).alias("schema_version")
    )


def schemas_of_batches(batches: DataFrame, schemas: DataFrame) -> DataFrame:
    """For each row of ``batches (table_name, batch, landed_at)``, the schema in force then.

    That is the one fetched last at or before the landing, else the table's lowest version;
    of equals, the higher version, then the higher id. All null for a table without a schema.
    """
    fits = F.col("s.fetched_at") <= F.col("landed_at")
    newest = F.struct("s.fetched_at", "s.version", "s.schema_id")
    oldest = F.struct(-F.col("s.version"), "s.schema_id", "s.fetched_at")
    chosen = F.coalesce(
        F.max_by("s", F.when(fits, newest)), F.max_by("s", oldest)
    )
    known = schemas.select("table_name", F.struct("schema_id", "version", "fetched_at").alias("s"))
    found = batches.join(known, "table_name", "left").groupBy("table_name", "batch", "landed_at").agg(chosen.alias("s"))
    return found.select("table_name", "batch", "landed_at", "s.*")


def absent_columns(raw: DataFrame, table_name: str, declared: DataFrame, versions: DataFrame) -> DataFrame:
    """Declared value columns that are null (absent) in every row of a batch.

    ``declared`` lists (table_name, version, column_name) and ``versions`` maps each batch
    to its schema version. A column the landing table lacks counts as absent everywhere.
    """
    # The table's declared column names: schema metadata, bounded by its column count.
    names = declared.where(F.col("table_name") == table_name).select("column_name").distinct().collect()
    cols = sorted({r["column_name"] for r in names})
    present = set(raw.columns)
    counts = raw.groupBy("batch").agg(
        *[
            (F.count(q(c)) if c in present else F.lit(0).cast("bigint")).alias(c)
            for c in cols
        ]
    )
    long = counts.unpivot(["batch"], cols, "column_name", "_n").where(F.col("_n") == 0)
    return (
        long.withColumn("table_name", F.lit(table_name))
        .join(versions, ["table_name", "batch"])
        # The declared columns of each schema version: a few hundred rows at most.
        .join(
            F.broadcast(declared.withColumnRenamed("version", "schema_version")),
            ["table_name", "schema_version", "column_name"],
        )
        .select("table_name", "batch", "column_name", "schema_version")
    )
