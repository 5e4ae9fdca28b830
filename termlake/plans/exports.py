"""CSV export jobs: publish a table as a headered CSV export and read exports back.

The jobs that write use a folder no earlier run used, under the session's checkpoint root, and
read that folder back, so what they return is what a consumer of the export would see.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlake.columns import ACTION, BATCH, EXPORT_FILE, KEY, LINE, TS, q
from termlake.functions.nulls import null_if_token
from termlake.functions.zones import landed_at
from termlake.operators.merge import latest_per_key
from termlake.operators.schema import ColumnSpec, typed_cell
from termlake.plans.jobs import merge_sections
from termlake.plans.sync import publish_changes, publish_snapshot, resolve_term
from termlake.sources.csv_files import read_csv_text, read_records, read_typed_csv, write_csv
from termlake.sources.lake import Lake, new_run_id
from termlake.sources.landing import Landing
from termlake.workspace import new_run_dir

# Declared columns of the documents table as a text export.
DOCUMENT_COLUMNS = (
    ColumnSpec("doc_id", "integer", "bigint"),
    ColumnSpec("text", "string", "string"),
    ColumnSpec("lang", "string", "string"),
    ColumnSpec("source", "string", "string"),
    ColumnSpec("n_chars", "integer", "bigint"),
)


# Columns of the logins table (a user's sign-in names).
LOGIN_COLUMNS = (
    ColumnSpec("key_id", "integer", "bigint"),
    ColumnSpec("value_user_id", "integer", "bigint"),
    ColumnSpec("value_account_id", "integer", "bigint"),
    ColumnSpec("value_workflow_state", "string", "string"),
    ColumnSpec("value_unique_id", "string", "string"),
    ColumnSpec("value_sis_user_id", "string", "string"),
    ColumnSpec("value_login_count", "integer", "bigint"),
    ColumnSpec("value_last_login_at", "string/date-time", "timestamp"),
    ColumnSpec("value_created_at", "string/date-time", "timestamp"),
    ColumnSpec("value_updated_at", "string/date-time", "timestamp"),
    ColumnSpec("value_deleted_at", "string/date-time", "timestamp"),
    ColumnSpec("value_unique_ids", "object", "string"),
    ColumnSpec("value_declared_user_type", "string", "string"),
    ColumnSpec("meta_ts", "string/date-time", "timestamp"),
)


def export_records(spark: SparkSession, folder: str, table: str, columns: Sequence[ColumnSpec]) -> DataFrame:
    """The typed records of a table's CSV files under ``folder``, snapshot parts and changes.

    Files lie in ``<table>/snapshot/<term_tag>/`` and ``<table>/changes/<batch>/``. A record has
    ``export_file`` or ``batch``, the path of its file below those, and ``line``, which grows
    within the file. Snapshot records have no action.
    """
    text = read_records(spark, f"{folder.rstrip('/')}/{table}", [*[c.name for c in columns], ACTION], required=[KEY])
    inner = rf"/{re.escape(table)}/(snapshot|changes)/(.*)$"
    kind, place = (F.regexp_extract("file", inner, i) for i in (1, 2))
    return text.where(kind != "").select(
        *[typed_cell(q(c.name), c.spark_type)[0].cast(c.spark_type).alias(c.name) for c in columns],
        F.when(kind == "changes", null_if_token(q(ACTION))).alias(ACTION),
        F.when(kind == "snapshot", place).alias(EXPORT_FILE),
        F.when(kind == "changes", place).alias(BATCH),
        F.col("record").alias(LINE),
    )


def merged_exports(spark: SparkSession, folder: str, table: str = "logins", columns: Sequence[ColumnSpec] = LOGIN_COLUMNS) -> DataFrame:
    """The current copy of any table, from its raw CSV files: the latest record per key, whole.

    Of records with the same change time, a change beats the snapshot, then the greater path
    wins, then the later record.
    """
    records = export_records(spark, folder, table, columns)
    order = [q(c).desc_nulls_last() for c in (BATCH, EXPORT_FILE, LINE)]
    return latest_per_key(records, [KEY], TS, order).drop(EXPORT_FILE, BATCH, LINE)


def sync_export(
    landing: Landing, lake: Lake, folder: str, as_of: str, table: str = "logins", columns: Sequence[ColumnSpec] = LOGIN_COLUMNS
) -> bool:
    """Bring any table up to date at ``as_of`` from its CSV files; false if nothing was to do.

    ``landing`` holds the school calendar. A term's first run publishes the files of its
    snapshot, repeated keys included. Each later one merges the records of all change files
    landed by then that no earlier run of the term has merged, however old they are. Outside a
    running term, and in one whose snapshot hasn't landed, nothing changes.
    """
    term = resolve_term(lake.spark, landing, as_of)
    if not term.in_term:
        return False
    names, run_id = [*[c.name for c in columns], ACTION], new_run_id()
    runs = lake.cursors().where((F.col("table_name") == table) & (F.col("term_tag") == term.term_tag))
    done = runs.agg(F.count(F.lit(1)).alias("runs"), F.max("last_seen").alias("until")).first()
    records = export_records(lake.spark, folder, table, columns)
    if not done["runs"]:
        snapshot = records.where(q(EXPORT_FILE).startswith(f"{term.term_tag}/"))
        if snapshot.isEmpty():
            return False
        publish_snapshot(lake, table, names, snapshot, term, run_id)
        return True
    landed = landed_at(q(BATCH))
    fresh = records.where(landed <= F.lit(term.as_of_utc))
    if done["runs"] > 1:  # the first run has merged no change
        fresh = fresh.where(landed > F.lit(done["until"]))
    publish_changes(lake, table, columns, fresh, term, run_id)
    return True


def export_current_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write the merged course sections as a headered CSV export; read it back as text."""
    merged = merge_sections(spark, root)
    path = write_csv(merged, new_run_dir(spark, "export_current_csv"))
    return read_csv_text(spark, path, merged.columns)


def scan_typed_csv(spark: SparkSession, root: str) -> DataFrame:
    """Round-trip the documents table through headered CSV and read it back typed by name."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    path = write_csv(docs.select(*[c.name for c in DOCUMENT_COLUMNS]), new_run_dir(spark, "scan_typed_csv"))
    return read_typed_csv(spark, path, DOCUMENT_COLUMNS)
