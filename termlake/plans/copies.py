"""Audits of published copies: what they held, and where two of them disagree."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termlake.columns import BATCH, EXPORT_FILE, LINE, TS, q
from termlake.functions.zones import instant_literal, landed_at, wall_literal, wall_to_instant
from termlake.operators import calendar as cal
from termlake.operators.compare import record_differences
from termlake.operators.merge import merge_changes, overlooked
from termlake.operators.runs import copies_held, with_reading_runs
from termlake.operators.schema import apply_schema
from termlake.plans.sync import archive_at_term_end, new_lake, stored, record_columns
from termlake.sources.lake import new_run_id
from termlake.sources.landing import REPLICATED, Landing


def run_times(landing: Landing, term_tag: str) -> DataFrame:
    """The ascending times of each table's runs in a term, ``table_name, seen``."""
    runs = landing.cursors().distinct().where(F.col("term_tag") == term_tag)
    return runs.groupBy("table_name").agg(F.sort_array(F.collect_list("last_seen")).alias("seen"))


def archive_history(spark: SparkSession, root: str, term_tag: str = "2024SPRING") -> DataFrame:
    """Every published copy of each table, with what it held if it is one of ``term_tag``.

    The term's snapshot and change feed are at hand; what other terms' copies held is null.
    """
    landing = Landing(spark, root)
    order = Window.partitionBy("table_name", "term_tag").orderBy("last_seen", "run_id", "current_path")
    published = landing.cursors().distinct().withColumn("run", F.row_number().over(order))
    held = copies_held(landing.all_snapshot_events(), landing.all_change_events(), run_times(landing, term_tag))
    held = held.withColumn("term_tag", F.lit(term_tag))
    return published.join(held, ["table_name", "term_tag", "run"], "left").select(
        "table_name", "term_tag", "run_id", "last_seen", "current_path", "changes_read", "rows_held", "rows_deleted", "newest_ts"
    )


def new_export(landing: Landing, table: str, term: str = "summer") -> DataFrame:
    """The typed full export of ``table`` that opened a later term, with its landing columns."""
    raw = landing.table(f"{REPLICATED[table]}_snapshot_{term}")
    return apply_schema(raw, landing.columns(table), keep=(EXPORT_FILE, LINE))


def _values(landing: Landing, table: str) -> list[str]:
    return [c.name for c in landing.columns(table) if c.name.startswith("value_")]


def snapshot_drift(spark: SparkSession, root: str, exported: str = "2024-05-28 05:12:00") -> DataFrame:
    """Records of users and course sections in which the maintained table had drifted from the
    full export taken at ``exported`` (UTC)."""
    landing, frames = Landing(spark, root), []
    for table in ("users", "course_sections"):
        changes = landing.changes(table)
        known = changes.where(q(TS).isNull() | (q(TS) < instant_literal(exported)))
        maintained = merge_changes(landing.snapshot(table), known, skip_empty=False)
        export = new_export(landing, table)
        # A merge with no change leaves one row for each key, the winner.
        export = merge_changes(export, changes.where("false"), skip_empty=False)
        frames.append(record_differences(maintained, export, _values(landing, table)).withColumn("table_name", F.lit(table)))
    problem = F.when(F.col("side") == "left_only", "extra").when(F.col("side") == "right_only", "missing").otherwise("different")
    return frames[0].unionByName(frames[1]).select(
        "table_name", "key_id", problem.alias("problem"), "columns",
        F.col("left_ts").alias("maintained_ts"), F.col("right_ts").alias("export_ts"),
    )


def current_vs_archive(
    spark: SparkSession, root: str, as_of: str = "2024-06-15 12:00:00", ended: str = "2024SPRING", running: str = "2024SUMMER"
) -> DataFrame:
    """User records whose current copy at ``as_of`` differs from the archive of the term that
    has ended.

    The term's archive is written as it stood at its end; the next term's full export then
    becomes the current copy and takes that term's changes. The two stored copies are compared.
    Before the next term's start the current copy still is the archive.
    """
    landing, table = Landing(spark, root), "users"
    lake, columns = new_lake(spark, "current_vs_archive"), record_columns(landing, table)
    archive_at_term_end(landing, lake, table, ended)
    start = cal.utc_terms(cal.term_table(landing.calendar())).where(F.col("term_tag") == running)
    now = wall_to_instant(wall_literal(as_of))
    begun = start.where(F.col("start_utc") <= now).select("start_utc", now.alias("now")).first()
    if begun is not None:
        lake.write_current(stored(new_export(landing, table), columns), table, new_run_id())
        changes = landing.changes(table)
        landed = landed_at(q(BATCH)) <= F.lit(begun["now"])
        changes = changes.where(landed & (q(TS).isNull() | (q(TS) >= F.lit(begun["start_utc"]))))
        merged = merge_changes(lake.read_current(table), changes, skip_empty=False, keep_landing=True)
        lake.write_current(stored(merged, columns), table, new_run_id())
    archive = lake.read_archive(table, ended)
    current = archive if begun is None else lake.read_current(table)
    side = F.when(F.col("side") == "left_only", "archive_only").when(F.col("side") == "right_only", "current_only").otherwise("changed")
    return record_differences(archive, current, _values(landing, table)).select(
        "key_id", side.alias("difference"), F.col("left_ts").alias("archive_ts"), F.col("right_ts").alias("current_ts")
    )


def repair_missed_changes(spark: SparkSession, root: str, term_tag: str = "2024SPRING") -> DataFrame:
    """Records that the term's runs left out of date, because their change landed after the
    cursor had passed it.

    The copy with all changes landed by the last run becomes the table's current copy and the
    term's archive; the cursor's time stays as it was.
    """
    landing, lake, frames = Landing(spark, root), new_lake(spark, "repair_missed_changes"), []
    times = run_times(landing, term_tag)
    last_runs = {r["table_name"]: r["last"] for r in times.select("table_name", F.array_max("seen").alias("last")).collect()}
    for table, last in sorted(last_runs.items()):
        snapshot, landed = landing.snapshot(table), landing.changes(table).where(landed_at(q(BATCH)) <= F.lit(last))
        known = with_reading_runs(landed.withColumn("table_name", F.lit(table)), times)
        read = F.col("first_run") <= F.col("last_run")
        known = known.withColumn("was_read", read).drop("table_name", "first_run", "last_run", "runs")
        frames.append(overlooked(snapshot, known, "was_read").select(F.lit(table).alias("table_name"), "*"))
        run_id, whole = new_run_id(), merge_changes(snapshot, landed, skip_empty=False, keep_landing=True)
        copy = lake.write_current(stored(whole, record_columns(landing, table)), table, run_id)
        lake.archive_published(copy, table, term_tag, run_id)
        lake.append_cursor(run_id, table, term_tag, last, copy)
    none = "table_name string, key_id bigint, held_ts timestamp, latest_ts timestamp, latest_action string, batch string, line bigint"
    return reduce(DataFrame.unionByName, frames) if frames else spark.createDataFrame([], none)
