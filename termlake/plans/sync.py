"""Sync jobs: keep each replicated table's current copy and term archive up to date.

A sync run happens at a moment ``as_of`` (US/Eastern wall time). It resolves the current
term; outside that term nothing is written, cursors included. Inside it, a table with no
cursor row for the term takes the term's full snapshot; otherwise the change rows of
batches landed by ``as_of`` with a change time at or after its cursor are staged and
merged into the current copy. Each table then gets a new current copy, a refreshed term
archive and, last, a cursor row with ``last_seen = as_of``. Tables are isolated: one that
fails is reported and keeps its old cursor, so its next run picks its changes up again.

The current copy keeps the winners' landing columns (``export_file``, ``batch``,
``line``), so merging an already applied row again changes nothing.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from termlake.columns import ACTION, BATCH, EXPORT_FILE, KEY, LINE, TS, q
from termlake.functions.zones import landed_at, wall_literal
from termlake.operators import calendar as cal
from termlake.operators import merge as mg
from termlake.operators import schema as sch
from termlake.sources.landing import TABLE_NAMES, Landing
from termlake.sources.lake import ARCHIVE, CURRENT, Copy, Lake, new_run_id
from termlake.workspace import new_run_dir

DEFAULT_AS_OF = "2024-02-01 12:00:00"
STATUS_SCHEMA = (
    "table_name string, term_tag string, mode string, since timestamp, changes_read bigint, "
    "rows_current bigint, status string"
)
logger = logging.getLogger(__name__)
STORED_LANDING = (EXPORT_FILE, BATCH, LINE)


@dataclass
class TermAt:
    """The current term at a moment, resolved once on the driver (a single row)."""

    term_tag: str | None
    start_utc: dt.datetime | None
    end_utc: dt.datetime | None
    as_of_utc: dt.datetime
    in_term: bool


def resolve_term(spark: SparkSession, landing: Landing, as_of: str) -> TermAt:
    terms = cal.term_table(landing.calendar())
    row = (
        cal.resolve_current_term(terms, wall_literal(as_of))
        .join(terms.select("year", "term", "term_tag"), ["year", "term"])
        .first()
    )
    if row is None:
        now = spark.range(1).select(cal.wall_to_instant(wall_literal(as_of)).alias("t")).first()["t"]
        return TermAt(None, None, None, now, False)
    return TermAt(row["term_tag"], row["start_utc"], row["end_utc"], row["as_of_utc"], bool(row["in_term"]))


def record_columns(landing: Landing, table: str) -> list[str]:
    return [c.name for c in landing.columns(table)] + [ACTION]


def stored(df: DataFrame, columns: list[str]) -> DataFrame:
    """A table in its stored form: record columns, action, then landing columns."""
    out = []
    for c in columns + list(STORED_LANDING):
        if c in df.columns:
            out.append(q(c))
        elif c in (ACTION, EXPORT_FILE, BATCH):
            out.append(F.lit(None).cast("string").alias(c))
        elif c == LINE:
            out.append(F.lit(None).cast("bigint").alias(c))
    return df.select(*out)


def with_declared(df: DataFrame, declared: Sequence[sch.ColumnSpec]) -> DataFrame:
    """``df`` with a null column for each one its schema has gained since it was written."""
    gained = {c.name: F.lit(None).cast(c.spark_type) for c in declared if c.name not in df.columns}
    return df.withColumns(gained) if gained else df


def cursor_since(cursors: DataFrame, table: str, term_tag: str) -> dt.datetime | None:
    row = (
        cursors.where((F.col("table_name") == table) & (F.col("term_tag") == term_tag))
        .agg(F.max("last_seen").alias("s"))
        .first()
    )
    return row["s"] if row else None


def select_changes(changes: DataFrame, since, as_of_utc) -> DataFrame:
    """Rows of batches landed by ``as_of_utc`` whose change time is at or after ``since``
    (or null)."""
    landed = landed_at(q(BATCH)) <= F.lit(as_of_utc)
    fresh = q(TS).isNull() | (q(TS) >= F.lit(since))
    return changes.where(landed & fresh)


@dataclass
class SyncResult:
    status: dict
    current: DataFrame | None


def new_status(table: str, term: TermAt) -> dict:
    return {
        "table_name": table,
        "term_tag": term.term_tag,
        "mode": "skipped",
        "since": None,
        "changes_read": 0,
        "rows_current": 0,
        "status": "ok",
    }


def publish_snapshot(
    lake: Lake, table: str, columns: list[str], snapshot: DataFrame, term: TermAt, run_id: int, overwrite_archive: bool = True
) -> Copy:
    """Make ``snapshot`` the current copy and the term's archive, and clear the staged changes."""
    copy = lake.write_current(stored(snapshot, columns), table, run_id)
    if overwrite_archive or lake.latest(table, ARCHIVE, term.term_tag) is None:
        lake.archive_published(copy, table, term.term_tag, run_id)
    lake.stage(stored(snapshot, columns).limit(0), table, run_id)
    lake.append_cursor(run_id, table, term.term_tag, term.as_of_utc, copy)
    return copy


def publish_changes(
    lake: Lake,
    table: str,
    declared: Sequence[sch.ColumnSpec],
    changes: DataFrame,
    term: TermAt,
    run_id: int,
    snapshot: DataFrame | None = None,
) -> tuple[Copy, int]:
    """Stage ``changes`` and publish the current copy with them merged in; also their number.

    The copy's own buckets are kept, so that only the changes are shuffled. With no change the
    copy stays as it is, repeated keys included. ``snapshot`` stands in for a lake that has no
    current copy yet.
    """
    columns = [*[c.name for c in declared], ACTION]
    staged = lake.stage(stored(changes, columns), table, run_id)
    current = lake.latest(table, CURRENT)
    if current is None:
        buckets = lake.new_buckets()
        merged = stored(snapshot, columns).repartition(buckets, KEY)
    else:
        buckets = current.buckets
        merged = with_declared(lake.read(current), declared)
    if staged.rows:
        merged = mg.merge_bucketed(merged, lake.read(staged), buckets)
    copy = lake.write_current(stored(merged, columns), table, run_id, buckets)
    lake.archive_published(copy, table, term.term_tag, run_id)
    lake.append_cursor(run_id, table, term.term_tag, term.as_of_utc, copy)
    return copy, staged.rows


def sync_one(
    spark: SparkSession,
    landing: Landing,
    lake: Lake,
    table: str,
    term: TermAt,
    run_id: int,
    force_snapshot: bool = False,
    overwrite_archive: bool = True,
    status: dict | None = None,
) -> SyncResult:
    """One table's sync at ``term``; writes current, archive, staging and cursor.

    ``status`` is filled as the run goes on, so that it tells how far a failed one came.
    """
    status = new_status(table, term) if status is None else status
    if not term.in_term:
        return SyncResult(status, None)
    since = None if force_snapshot else cursor_since(lake.cursors(), table, term.term_tag)
    if since is None:
        status["mode"] = "snapshot"
        columns = record_columns(landing, table)
        copy = publish_snapshot(lake, table, columns, landing.snapshot(table), term, run_id, overwrite_archive)
    else:
        status.update(mode="incremental", since=since)
        changes = select_changes(landing.changes(table), since, term.as_of_utc)
        copy, status["changes_read"] = publish_changes(
            lake, table, landing.columns(table), changes, term, run_id, landing.snapshot(table)
        )
    status["rows_current"] = copy.rows
    return SyncResult(status, lake.read(copy))


#: Tables synced side by side; each takes what the cluster has free.
AT_ONCE = 4


def sync_all(
    spark: SparkSession,
    landing: Landing,
    lake: Lake,
    as_of: str,
    tables=TABLE_NAMES,
) -> DataFrame:
    """Sync every table at ``as_of``, several at once; one status row per table, failures
    isolated."""
    term = resolve_term(spark, landing, as_of)
    run_id = new_run_id()

    def sync(table: str) -> dict:
        status = new_status(table, term)
        try:
            sync_one(spark, landing, lake, table, term, run_id, status=status)
        except Exception:
            logger.exception("sync of %s failed", table)
            status.update(status="failed", changes_read=0, rows_current=0)
        return status

    with ThreadPoolExecutor(AT_ONCE) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(sync), table) for table in tables]
        rows = [r.result() for r in running]
    return spark.createDataFrame([Row(**r) for r in rows], STATUS_SCHEMA)


# --- Jobs over a landing root -----------------------------------------------------------


def new_lake(spark: SparkSession, label: str) -> Lake:
    """An empty lake in a folder of its own."""
    return Lake(spark, new_run_dir(spark, label))


def _lake_for(spark: SparkSession, landing: Landing, label: str, seed: bool = True) -> Lake:
    """A fresh lake whose cursor table starts from the landing's control table."""
    lake = new_lake(spark, label)
    if seed:
        lake.seed_cursors(landing.cursors())
    return lake


def _empty(spark: SparkSession, landing: Landing, table: str) -> DataFrame:
    return sch.empty_typed(spark, landing.columns(table), True)


def sync_tables(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Resolve the term at ``as_of``, gate on it and sync users, sections and enrollments."""
    landing = Landing(spark, root)
    return sync_all(spark, landing, _lake_for(spark, landing, "sync_tables"), as_of)


def sync_table(
    spark: SparkSession, root: str, table: str = "enrollments", as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Sync one table at ``as_of``; its new current copy (empty outside the term)."""
    landing = Landing(spark, root)
    lake = _lake_for(spark, landing, "sync_table")
    term = resolve_term(spark, landing, as_of)
    result = sync_one(spark, landing, lake, table, term, new_run_id())
    cols = record_columns(landing, table)
    return result.current.select(*cols) if result.current is not None else _empty(spark, landing, table)


def take_term_snapshot(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, overwrite: bool = False) -> DataFrame:
    """First run of a term for users: publish the full export as current and archive."""
    landing = Landing(spark, root)
    lake = _lake_for(spark, landing, "take_term_snapshot", seed=False)
    term = resolve_term(spark, landing, as_of)
    if term.term_tag is None:
        return _empty(spark, landing, "users")
    # The first run of a term publishes the snapshot whether or not the term has begun.
    term = TermAt(term.term_tag, term.start_utc, term.end_utc, term.as_of_utc, True)
    result = sync_one(spark, landing, lake, "users", term, new_run_id(), True, overwrite)
    return result.current.select(*record_columns(landing, "users"))


def apply_changes_since_cursor(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Incremental run for enrollments: stage the changes since its cursor and merge them."""
    return _incremental(spark, root, as_of)[0]


def stage_changes(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The staged enrollment changes after an incremental run at ``as_of``."""
    landing = Landing(spark, root)
    lake = _incremental(spark, root, as_of)[1]
    staged = lake.read_staged("enrollments")
    cols = record_columns(landing, "enrollments") + [BATCH, LINE]
    return staged.select(*cols)


def _incremental(spark: SparkSession, root: str, as_of: str) -> tuple[DataFrame, Lake]:
    landing, table = Landing(spark, root), "enrollments"
    lake = _lake_for(spark, landing, "incremental")
    term = resolve_term(spark, landing, as_of)
    if term.term_tag is None:
        return _empty(spark, landing, table), lake
    since = cursor_since(lake.cursors(), table, term.term_tag) or term.start_utc
    changes = select_changes(landing.changes(table), since, term.as_of_utc)
    copy, _ = publish_changes(lake, table, landing.columns(table), changes, term, new_run_id(), landing.snapshot(table))
    return lake.read(copy).select(*record_columns(landing, table)), lake


def merge_empty_increment(spark: SparkSession, root: str, after: str = "2030-01-01 00:00:00") -> DataFrame:
    """Enrollments with no change selected: the current copy stays exactly as it was
    (duplicate keys, no action column) and the term archive is refreshed with it."""
    landing = Landing(spark, root)
    lake = _lake_for(spark, landing, "empty_increment", seed=False)
    base = landing.snapshot("enrollments", keep_landing=False)
    changes = landing.changes("enrollments").where(q(TS) > F.to_timestamp(F.lit(after)))
    result = mg.merge_changes(base, changes)
    term = resolve_term(spark, landing, DEFAULT_AS_OF)
    if term.term_tag is not None:
        lake.archive(result, "enrollments", term.term_tag, new_run_id(), True)
        return lake.read_archive("enrollments", term.term_tag).drop("term_tag")
    return result


def write_current(spark: SparkSession, root: str) -> DataFrame:
    """Publish merged users as a new current copy and read it back."""
    from termlake.plans.jobs import merge_users

    landing = Landing(spark, root)
    lake = _lake_for(spark, landing, "write_current", seed=False)
    lake.write_current(merge_users(spark, root), "users", new_run_id())
    return lake.read_current("users")


def archive_term(spark: SparkSession, root: str) -> DataFrame:
    """Archive the section snapshot under 2023FALL and merged sections under 2024SPRING,
    then try 2024SPRING again without overwrite (kept); read every term back."""
    from termlake.plans.jobs import merge_sections

    landing = Landing(spark, root)
    lake = _lake_for(spark, landing, "archive_term", seed=False)
    cols = record_columns(landing, "course_sections")
    snap = stored(landing.snapshot("course_sections"), cols).select(*cols)
    lake.archive(snap, "course_sections", "2023FALL", new_run_id(), True)
    merged = merge_sections(spark, root)
    lake.archive(merged, "course_sections", "2024SPRING", new_run_id(), True)
    kept = not lake.archive(snap, "course_sections", "2024SPRING", new_run_id(), False)
    if not kept:
        raise RuntimeError("an existing archive was replaced without overwrite")
    return lake.read_archive("course_sections").select(*cols, "term_tag")


def resume_changes(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per table: where its next run resumes (cursor or term start) and rows waiting."""
    landing = Landing(spark, root)
    term = resolve_term(spark, landing, as_of)
    cursors = landing.cursors()
    frames = []
    for table in TABLE_NAMES:
        since = cursor_since(cursors, table, term.term_tag) if term.term_tag else None
        from_cursor = since is not None
        if since is None:
            since = term.start_utc
        events = landing.change_events(table)
        pending = events.where(
            (landed_at(F.col(BATCH)) <= F.lit(term.as_of_utc))
            & (F.col(TS).isNull() | (F.col(TS) >= F.lit(since)))
        ) if since is not None else events.where(F.lit(False))
        frames.append(
            pending.agg(F.count(F.lit(1)).alias("rows_pending")).select(
                F.lit(table).alias("table_name"),
                F.lit(term.term_tag).cast("string").alias("term_tag"),
                F.lit(since).cast("timestamp").alias("since"),
                F.lit(from_cursor).alias("from_cursor"),
                F.col("rows_pending").cast("bigint").alias("rows_pending"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def archive_at_term_end(landing: Landing, lake: Lake, table: str, term_tag: str) -> bool:
    """Archive a table as it stood at the end of ``term_tag``; false if there is no such term."""
    terms = cal.utc_terms(cal.term_table(landing.calendar())).where(F.col("term_tag") == term_tag)
    row = terms.select("start_utc", "end_utc").first()
    if row is None:
        return False
    changes = select_changes(landing.changes(table), row["start_utc"], row["end_utc"])
    merged = mg.merge_changes(landing.snapshot(table), changes, skip_empty=False)
    return lake.archive(merged.select(*record_columns(landing, table)), table, term_tag, new_run_id(), True)


def term_end_archive(spark: SparkSession, root: str, term_tag: str = "2024SPRING") -> DataFrame:
    """The users archive of ``term_tag`` as it stands at the term's end."""
    landing, lake = Landing(spark, root), new_lake(spark, "term_end_archive")
    if not archive_at_term_end(landing, lake, "users", term_tag):
        return _empty(spark, landing, "users")
    return lake.read_archive("users", term_tag).select(*record_columns(landing, "users"))


def quarantine_bad_cells(spark: SparkSession, root: str) -> DataFrame:
    """Validate every replicated table: keep typed rows (bad cells null) and write each
    failing cell to a quarantine table; return the quarantine table."""
    landing = Landing(spark, root)
    lake = _lake_for(spark, landing, "quarantine", seed=False)
    run_id = new_run_id()
    frames = []
    for table in TABLE_NAMES:
        columns = landing.columns(table)
        for kind, raw, source in (
            ("snapshot", landing.snapshot_raw(table), EXPORT_FILE),
            ("changes", landing.changes_raw(table), BATCH),
        ):
            bad = sch.bad_cells(raw, columns, source).select(F.lit(table).alias("table_name"), "*")
            frames.append(bad)
            typed = landing.snapshot(table) if kind == "snapshot" else landing.changes(table)
            typed.write.parquet(f"{lake.root}/{table}/typed_{kind}/{run_id}")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    qpath = f"{lake.root}/_quarantine/{run_id}"
    out.dropDuplicates(["table_name", "source", "line", "column_name"]).write.parquet(qpath)
    return spark.read.parquet(qpath)
