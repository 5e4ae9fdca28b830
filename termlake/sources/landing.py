"""The landing area: raw exports, change batches and control tables as Parquet tables.

A landing root holds one Parquet table per name (``<root>/<name>.parquet``). Each
replicated table comes as ``<prefix>_snapshot`` (the term's full export, every cell the raw
CSV text, with ``export_file`` and ``line``) and ``<prefix>_changes`` (change batches,
with ``batch`` and ``line``). ``export_schemas`` holds each table's JSON Schema versions,
``academic_calendar`` the school calendar and ``sync_cursors`` earlier sync runs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlake.columns import ACTION, BATCH, EXPORT_FILE, KEY, LINE, TS, q
from termlake.functions.nulls import null_if_token
from termlake.functions.parsing import parse_timestamp
from termlake.operators.schema import ColumnSpec, apply_schema, latest_schema

# Replicated tables and the prefix of their landing tables.
REPLICATED = {
    "users": "user",
    "course_sections": "section",
    "enrollments": "enrollment",
}
TABLE_NAMES = tuple(REPLICATED)


def instant_of(cell):
    """The instant of a raw ``meta_ts``-style cell; null for null tokens and bad text."""
    return parse_timestamp(null_if_token(cell))[0]


@dataclass
class Landing:
    spark: SparkSession
    root: str
    _columns: dict = field(default_factory=dict, init=False, repr=False)

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    def snapshot_raw(self, table_name: str) -> DataFrame:
        return self.table(f"{REPLICATED[table_name]}_snapshot")

    def changes_raw(self, table_name: str) -> DataFrame:
        return self.table(f"{REPLICATED[table_name]}_changes")

    def schemas(self) -> DataFrame:
        return self.table("export_schemas")

    def calendar(self) -> DataFrame:
        return self.table("academic_calendar")

    def cursors(self) -> DataFrame:
        return self.table("sync_cursors")

    def columns(self, table_name: str) -> list[ColumnSpec]:
        """Output columns of the table's latest schema version (looked up once)."""
        if table_name not in self._columns:
            self._columns[table_name] = latest_schema(self.schemas(), table_name)
        return self._columns[table_name]

    def snapshot(self, table_name: str, keep_landing: bool = True) -> DataFrame:
        """The typed snapshot; a cell failing its type is null."""
        keep = (EXPORT_FILE, LINE) if keep_landing else ()
        return apply_schema(self.snapshot_raw(table_name), self.columns(table_name), keep=keep)

    def changes(self, table_name: str, keep_landing: bool = True) -> DataFrame:
        """The typed change rows with their action; a cell failing its type is null."""
        keep = (BATCH, LINE) if keep_landing else ()
        return apply_schema(
            self.changes_raw(table_name), self.columns(table_name), keep=keep, with_action=True
        )


    def change_events(self, table_name: str) -> DataFrame:
        """Narrow view of the change feed: table, key, arrival, change time, delete flag.

        ``meta_ts`` is the parsed instant; ``ts_cell`` keeps the raw text.
        """
        return change_events(self.changes_raw(table_name), table_name)

    def snapshot_events(self, table_name: str) -> DataFrame:
        """Narrow view of the snapshot: table, key, export file, line and change time."""
        raw = self.snapshot_raw(table_name)
        return raw.select(
            F.lit(table_name).alias("table_name"),
            q(KEY).alias(KEY),
            q(EXPORT_FILE).alias(EXPORT_FILE),
            q(LINE).alias(LINE),
            instant_of(q(TS)).alias(TS),
        )

    def all_change_events(self) -> DataFrame:
        return _union_all([self.change_events(t) for t in TABLE_NAMES])

    def all_snapshot_events(self) -> DataFrame:
        return _union_all([self.snapshot_events(t) for t in TABLE_NAMES])


def change_events(raw: DataFrame, table_name: str) -> DataFrame:
    """Narrow view of raw change rows (a table or a stream): table, key, arrival, change
    time as an instant, its raw cell and a delete flag."""
    return raw.select(
        F.lit(table_name).alias("table_name"),
        q(KEY).alias(KEY),
        q(BATCH).alias(BATCH),
        q(LINE).alias(LINE),
        instant_of(q(TS)).alias(TS),
        q(TS).alias("ts_cell"),
        F.coalesce(q(ACTION) == "D", F.lit(False)).alias("is_delete"),
    )


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_label(df: DataFrame, table_name: str) -> DataFrame:
    return df.withColumn("table_name", F.lit(table_name))
