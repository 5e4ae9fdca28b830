"""Structured Streaming upkeep of replicated tables and of the batch audit.

Change batches land as files in a folder; a file stream picks up each new file once and
its checkpoint remembers which were read, so a stopped query resumes where it left off.
Every micro-batch is applied with ``foreachBatch``:

* :class:`ChangeApplier` types the rows and publishes them as a new layer of the table's
  current copy, so that a trigger writes no more than its own rows; the latest-row-per-key
  rule is applied when the copy is read. However many batches a trigger finds waiting, a copy
  is published after each; it is also the term's archive and has a cursor row (``last_seen``
  unchanged, since the stream's read position lives in its checkpoint). Rows keep their landing columns, so a micro-batch replayed after a failure
  changes nothing. Every so many triggers the layers are compacted into a whole copy.
* :class:`AuditUpdater` keeps the batch audit: it logs the narrow change events of each
  micro-batch by landing day, and recomputes the audit of the batches it touched (and of their
  successors, whose late-row count depends on them) from those days' log.

No watermark is used: a late change is compared on its change time like any other and is
never dropped for its age.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termlake.columns import ACTION, BATCH, LINE, TS, q
from termlake.functions.zones import landed_at, utc_date
from termlake.operators import audit as au
from termlake.operators.schema import ColumnSpec, apply_schema
from termlake.sources.lake import CURRENT, Lake, new_run_id
from termlake.sources.landing import change_events

STORED_LANDING = ("export_file", BATCH, LINE)


def stored_form(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Record columns, the action, then the landing columns (typed nulls where absent)."""
    out = []
    for c in list(columns) + list(STORED_LANDING):
        if c in df.columns:
            out.append(q(c))
        elif c == LINE:
            out.append(F.lit(None).cast("bigint").alias(c))
        else:
            out.append(F.lit(None).cast("string").alias(c))
    return df.select(*out)


def read_change_stream(
    spark: SparkSession, folder: str, schema, files_per_trigger: int | None = None, bytes_per_trigger: int = 1 << 30
) -> DataFrame:
    """A stream of the raw change rows of the Parquet files landing under ``folder``.

    A trigger takes as many waiting files as make up ``bytes_per_trigger``, at least one, so that
    a long backlog of small batches needs few triggers; or ``files_per_trigger`` files, if given.
    """
    most = {"maxBytesPerTrigger": bytes_per_trigger} if files_per_trigger is None else {"maxFilesPerTrigger": files_per_trigger}
    return spark.readStream.schema(schema).options(recursiveFileLookup="true", **most).parquet(folder)


class ChangeApplier:
    """``foreachBatch`` handler that adds each micro-batch to one table's current copy.

    ``base`` is the table's snapshot, published first if there is no current copy yet. After
    ``compact_after`` triggers the copy is made whole again, and with ``expire`` the folders
    that this leaves without use are removed; don't set it while others read older copies.
    """

    def __init__(
        self,
        lake: Lake,
        table: str,
        columns: Sequence[ColumnSpec],
        base: DataFrame,
        term_tag: str | None,
        compact_after: int = 32,
        expire: bool = False,
    ) -> None:
        self.lake = lake
        self.table = table
        self.columns = list(columns)
        self.record = [c.name for c in self.columns] + [ACTION]
        self.base = base
        self.term_tag = term_tag
        self.compact_after = compact_after
        self.expire = expire

    def _last_seen(self) -> dt.datetime | None:
        row = (
            self.lake.cursors()
            .where((F.col("table_name") == self.table) & (F.col("term_tag") == self.term_tag))
            .agg(F.max("last_seen").alias("s"))
            .first()
        )
        return row["s"] if row else None

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        if self.lake.latest(self.table, CURRENT) is None:
            self.lake.write_current(stored_form(self.base, self.record), self.table, new_run_id())
        typed = apply_schema(batch, self.columns, keep=(BATCH, LINE), with_action=True)
        last_seen = self._last_seen()
        copy = self.lake.add_changes(stored_form(typed, self.record), self.table, new_run_id(), self.term_tag, last_seen)
        if len(copy.layers) < self.compact_after:
            return
        run_id = new_run_id()
        copy = self.lake.compact(self.table, run_id)
        if self.term_tag is not None:
            self.lake.archive_published(copy, self.table, self.term_tag, run_id)
        self.lake.append_cursor(run_id, self.table, self.term_tag, last_seen, copy)
        if self.expire:
            self.lake.expire()


def apply_change_stream(
    changes: DataFrame,
    applier: ChangeApplier,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start applying a raw change stream; ``available_now`` stops once caught up."""
    writer = changes.writeStream.foreachBatch(applier).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_of(lake: Lake, table: str, record: Sequence[str]) -> DataFrame | None:
    """The table's published current copy, record columns only."""
    current = lake.read_current(table)
    return None if current is None else current.select(*[q(c) for c in record])


class AuditUpdater:
    """``foreachBatch`` handler that keeps the batch audit of landed change events."""

    def __init__(self, root: str) -> None:
        self.root = root.rstrip("/")

    @property
    def events_path(self) -> str:
        return f"{self.root}/events"

    @property
    def batches_path(self) -> str:
        return f"{self.root}/batches"

    @property
    def audit_path(self) -> str:
        return f"{self.root}/audit"

    def __call__(self, events: DataFrame, epoch_id: int) -> None:
        if events.isEmpty():
            return
        spark, epoch = events.sparkSession, F.lit(epoch_id).cast("bigint")
        # Parted by epoch too: a replayed epoch overwrites its own rows only.
        _overwrite(events.withColumns({"day": _landing_day(), "epoch": epoch}), self.events_path, "day", "epoch")
        _overwrite(events.select("table_name", BATCH).distinct().withColumn("epoch", epoch), self.batches_path, "epoch")
        batches = spark.read.parquet(self.batches_path)
        landings = au.batch_landings(batches)
        touched = batches.where(F.col("epoch") == epoch_id).select("table_name", BATCH)
        # A touched batch and the batch after it (whose late rows depend on its landing).
        nxt = landings.join(
            touched.withColumnRenamed(BATCH, "prev_batch"), ["table_name", "prev_batch"], "left_semi"
        ).select("table_name", BATCH)
        affected = touched.unionByName(nxt).distinct()
        days = [r["day"] for r in affected.select(_landing_day().alias("day")).distinct().collect()]
        logged = spark.read.option("basePath", self.events_path).parquet(*[f"{self.events_path}/day={day}" for day in days])
        scope = logged.drop("day", "epoch").join(affected, ["table_name", BATCH], "left_semi")
        _overwrite(au.batch_audit(scope, landings).withColumn("epoch", epoch), self.audit_path, "epoch")


def _landing_day() -> Column:
    """The UTC day a batch landed, as the name of its folder."""
    return F.coalesce(utc_date(landed_at(F.col(BATCH))).cast("string"), F.lit("unknown"))


def _overwrite(rows: DataFrame, path: str, *parts: str) -> None:
    """Write ``rows``, replacing only the parts of the folder that they belong to."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)


def audit_stream(streams: dict[str, DataFrame], updater: AuditUpdater, checkpoint: str) -> StreamingQuery:
    """Start the audit over raw change streams given per table name; stops once caught up."""
    events = None
    for table_name, raw in streams.items():
        ev = change_events(raw, table_name)
        events = ev if events is None else events.unionByName(ev)
    return (
        events.writeStream.foreachBatch(updater)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def published_audit(spark: SparkSession, updater: AuditUpdater) -> DataFrame:
    """The audit as it stands: each batch's row from the latest epoch that computed it."""
    rows = spark.read.parquet(updater.audit_path)
    w = Window.partitionBy("table_name", BATCH).orderBy(F.col("epoch").desc())
    return (
        rows.withColumn("_r", F.row_number().over(w))
        .where("_r = 1")
        .drop("_r", "epoch")
        .select("table_name", BATCH, "landed", "rows", "distinct_rows", "keys", "deletes", "null_ts", "late_rows")
    )
