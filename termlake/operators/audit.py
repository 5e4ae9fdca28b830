"""Audits of the landed change feed: batch sizes, late and stale rows, hot records.

Inputs are the narrow event views of :class:`termlake.sources.landing.Landing`
(``table_name``, ``key_id``, ``batch`` or ``export_file``, ``line``, ``meta_ts`` as an
instant). Every audit is set-based over all batches at once. Per-record running values go
through :mod:`termlake.operators.ordered`, so one hot record never lands in one task, and
aggregations combine map-side before they shuffle.

Rows equal in ``(batch, line)`` are copies of one landed line, so distinct rows of a batch
are its distinct line numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termlake.columns import BATCH, EXPORT_FILE, KEY, LINE, TS
from termlake.functions.nulls import NULL_TOKENS
from termlake.functions.zones import landed_at, utc_date
from termlake.operators.ordered import large_groups, previous_value, prior_max, running_sums

TABLE = "table_name"
ROWS_PER_TASK = 250_000


def batch_landings(changes: DataFrame) -> DataFrame:
    """One row per (table, batch): its landing time, and the previous batch (name order)
    and its landing time."""
    batches = changes.select(TABLE, BATCH).distinct()
    with_prev = previous_value(batches, [TABLE], [BATCH], BATCH, "_prev_batch")
    return with_prev.select(
        TABLE,
        BATCH,
        landed_at(F.col(BATCH)).alias("landed"),
        landed_at(F.col("_prev_batch")).alias("prev_landed"),
        F.col("_prev_batch").alias("prev_batch"),
    )


def _distinct_per_batch(changes: DataFrame, column: str, out: str, partitions: int) -> DataFrame:
    """Per (table, batch): how many different values ``column`` has, nulls aside."""
    pairs = changes.where(F.col(column).isNotNull()).select(TABLE, BATCH, column)
    return pairs.repartition(partitions, TABLE, BATCH, column).distinct().groupBy(TABLE, BATCH).agg(F.count(F.lit(1)).alias(out))


def batch_audit(changes: DataFrame, landings: DataFrame | None = None) -> DataFrame:
    """Per (table, batch): landing time, rows, distinct rows, keys, deletes, null change
    times and rows older than the previous batch's landing.

    ``landings`` (from :func:`batch_landings`) may cover more batches than ``changes``,
    so the audit of a few batches can be computed with every batch's predecessor known.

    Rows are summed where they are read, next to the landings (a short row for each batch).
    Only distinct values are shuffled, to so many tasks that each holds ``ROWS_PER_TASK`` or so.
    """
    if landings is None:
        landings = batch_landings(changes)
    late = F.coalesce(F.col(TS) < F.col("prev_landed"), F.lit(False))
    sums = (
        changes.join(F.broadcast(landings.select(TABLE, BATCH, "landed", "prev_landed")), [TABLE, BATCH])
        .groupBy(TABLE, BATCH, "landed")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("is_delete")).alias("deletes"),
            F.count_if(F.col("ts_cell").isNull() | F.col("ts_cell").isin(*NULL_TOKENS)).alias("null_ts"),
            F.count_if(late).alias("late_rows"),
        )
    )
    usual = int(changes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitions = max(usual, changes.count() // ROWS_PER_TASK + 1)
    lines = _distinct_per_batch(changes, LINE, "distinct_rows", partitions)
    keys = _distinct_per_batch(changes, KEY, "keys", partitions)
    counts = ("rows", "distinct_rows", "keys", "deletes", "null_ts", "late_rows")
    return (
        sums.join(lines, [TABLE, BATCH], "left")
        .join(keys, [TABLE, BATCH], "left")
        .select(TABLE, BATCH, "landed", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])
    )


def redelivered_batches(changes: DataFrame) -> DataFrame:
    """Batches holding a landed line more than once: all rows and the repeated ones."""
    per = changes.groupBy(TABLE, BATCH).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(LINE).alias("_distinct")
    )
    return per.where(F.col("rows") > F.col("_distinct")).select(
        TABLE,
        BATCH,
        F.col("rows").cast("bigint").alias("rows"),
        (F.col("rows") - F.col("_distinct")).cast("bigint").alias("repeated_rows"),
    )


def late_changes(changes: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Change rows older than a change of the same record that arrived before them.

    Arrival is the snapshot first, then batches by name, then lines. ``newer_ts`` is the
    latest change time among earlier arrivals of the record; null times never count.

    Rows are shuffled once, by record; records too large for one task are spread over many.
    """
    exported = snapshot.select(
        TABLE, KEY, F.lit(0).alias("_src"), F.lit("").alias(BATCH), F.lit(0).cast(changes.schema[LINE].dataType).alias(LINE), TS
    )
    arrivals = exported.unionByName(changes.select(TABLE, KEY, F.lit(1).alias("_src"), BATCH, LINE, TS))
    large = large_groups(arrivals, [TABLE, KEY])
    if large is None:
        return _late(arrivals, spread=False)
    return _late(arrivals.where(~large), spread=False).union(_late(arrivals.where(large), spread=True))


def _late(arrivals: DataFrame, spread: bool) -> DataFrame:
    scanned = prior_max(arrivals, [TABLE, KEY], ["_src", BATCH, LINE, TS], TS, "newer_ts", spread=spread)
    # A line that landed again is no newer than itself, so its copies can go last, when few rows
    # are left. A scan of whole groups leaves them side by side, so they need no other sort.
    copies = Window.partitionBy(TABLE, KEY, "_src", BATCH, LINE).orderBy(TS)
    late = scanned.where((F.col("_src") == 1) & (F.col(TS) < F.col("newer_ts"))).withColumn("_copy", F.row_number().over(copies))
    return late.where("_copy = 1").select(TABLE, KEY, BATCH, LINE, TS, "newer_ts")


def stale_changes(changes: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Change rows older than the latest snapshot row of the same record.

    The snapshot time is first attached to each (record, batch) pair, which is small even
    for a record changed in every batch, and then to the rows on (record, batch), so a hot
    record's rows never meet in one task.
    """
    snap = snapshot.groupBy(TABLE, KEY).agg(F.max(TS).alias("snapshot_ts")).where(
        F.col("snapshot_ts").isNotNull()
    )
    pairs = changes.select(TABLE, KEY, BATCH).distinct().join(snap, [TABLE, KEY])
    return (
        changes.where(F.col(TS).isNotNull())
        .join(pairs, [TABLE, KEY, BATCH])
        .where(F.col(TS) < F.col("snapshot_ts"))
        .dropDuplicates([TABLE, BATCH, LINE])
        .select(TABLE, KEY, BATCH, LINE, TS, "snapshot_ts")
    )


def hot_keys(changes: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` records with the most change rows per table; ties to the smaller key."""
    counts = changes.groupBy(TABLE, KEY).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy(TABLE).orderBy(F.col("rows").desc(), F.col(KEY).asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select(TABLE, F.col("rank").cast("int").alias("rank"), KEY, F.col("rows").cast("bigint").alias("rows"))
    )


def changes_by_term(tagged: DataFrame) -> DataFrame:
    """Change rows and changed records per table and term tag (rows already tagged)."""
    return tagged.groupBy(TABLE, "term_tag").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct(KEY).cast("bigint").alias("keys"),
    )


def changes_between_terms(tagged_batches: DataFrame) -> DataFrame:
    """Per table: batches whose landing no term contains, their rows and landing span.

    ``tagged_batches`` has one row per (table, batch) with ``landed``, ``rows`` and the
    landing's ``term_tag``.
    """
    return (
        tagged_batches.where(F.col("term_tag").isNull())
        .groupBy(TABLE)
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("batches"),
            F.sum("rows").cast("bigint").alias("rows"),
            F.min("landed").alias("first_landed"),
            F.max("landed").alias("last_landed"),
        )
    )


def changed_keys_per_day(changes: DataFrame, lg_k: int = 12) -> DataFrame:
    """Per table and UTC day of the change time: approximate distinct records, exact rows.

    The distinct count is a DataSketches HLL sketch (``2**lg_k`` buckets, about 1.6%
    error at the default), merged across tasks; small days are held as exact coupon
    lists, so they come out exact.
    """
    return (
        changes.where(F.col(TS).isNotNull())
        .groupBy(TABLE, utc_date(F.col(TS)).alias("day"))
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg(KEY, lg_k)).cast("bigint").alias("keys"),
            F.count(F.lit(1)).cast("bigint").alias("rows"),
        )
    )


QUANTILES = (0.5, 0.9, 0.99)


def change_count_quantiles(changes: DataFrame, quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Per table: approximate quantiles of change rows per record, exact key count and max."""
    counts = changes.groupBy(TABLE, KEY).agg(F.count(F.lit(1)).alias("n"))
    agg = counts.groupBy(TABLE).agg(
        F.percentile_approx("n", list(quantiles), accuracy).alias("_values"),
        F.count(F.lit(1)).cast("bigint").alias("keys"),
        F.max("n").cast("bigint").alias("max_rows"),
    )
    qs = F.array(*[F.lit(float(x)) for x in quantiles])
    return agg.select(
        TABLE, F.posexplode(qs).alias("_i", "q"), "_values", "keys", "max_rows"
    ).select(
        TABLE, "q", F.col("_values")[F.col("_i")].cast("bigint").alias("value"), "keys", "max_rows"
    )


def snapshot_duplicates(snapshot: DataFrame) -> DataFrame:
    """Records exported on more than one line, and the copy the merge rule keeps."""
    rank = F.struct(
        F.col(TS).isNull().alias("_null"),
        F.coalesce(F.col(TS), F.lit(0).cast("timestamp")).alias("_ts"),
        F.col(EXPORT_FILE).alias("kept_file"),
        F.col(LINE).alias("kept_line"),
    )
    return (
        snapshot.groupBy(TABLE, KEY)
        .agg(F.count(F.lit(1)).alias("copies"), F.max(rank).alias("_best"))
        .where(F.col("copies") > 1)
        .select(TABLE, KEY, F.col("copies").cast("bigint").alias("copies"), "_best.kept_file", "_best.kept_line")
    )


def cursor_status(cursors: DataFrame) -> DataFrame:
    """Per table and term: runs, the latest run, cursor and path, and runs it missed."""
    c = cursors.dropDuplicates()
    per = c.groupBy(TABLE, "term_tag").agg(
        F.count_distinct("run_id").cast("bigint").alias("runs"),
        F.max("run_id").alias("last_run_id"),
        F.max("last_seen").alias("last_seen"),
        F.max(F.struct("run_id", "current_path"))["current_path"].alias("current_path"),
    )
    term_runs = c.select("term_tag", "run_id").distinct()
    table_runs = c.select(TABLE, "term_tag", "run_id").distinct()
    missed = (
        per.select(TABLE, "term_tag")
        .join(term_runs, "term_tag")
        .join(table_runs, [TABLE, "term_tag", "run_id"], "left_anti")
        .groupBy(TABLE, "term_tag")
        .agg(F.count(F.lit(1)).alias("missed_runs"))
    )
    return per.join(missed, [TABLE, "term_tag"], "left").select(
        TABLE,
        "term_tag",
        "runs",
        "last_run_id",
        "last_seen",
        "current_path",
        F.coalesce(F.col("missed_runs"), F.lit(0)).cast("bigint").alias("missed_runs"),
    )


def key_change_summary(changes: DataFrame, snapshot_keys: DataFrame, winners: DataFrame) -> DataFrame:
    """Per changed record: rows, batches, first and last change time, whether the snapshot
    has it and whether its merge winner is a delete."""
    per = changes.groupBy(KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct(BATCH).cast("bigint").alias("batches"),
        F.min(TS).alias("first_ts"),
        F.max(TS).alias("last_ts"),
    )
    snap = snapshot_keys.select(KEY).distinct().withColumn("in_snapshot", F.lit(True))
    dead = winners.select(KEY, F.coalesce(F.col("meta_action") == "D", F.lit(False)).alias("deleted"))
    return (
        per.join(snap, KEY, "left")
        .join(dead, KEY, "left")
        .select(
            KEY,
            "rows",
            "batches",
            "first_ts",
            "last_ts",
            F.coalesce("in_snapshot", F.lit(False)).alias("in_snapshot"),
            F.coalesce("deleted", F.lit(False)).alias("deleted"),
        )
    )


def replay_audit(changes: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per batch in name order, as if each were merged into the state in turn.

    Merging batches one at a time in name order ends where merging them together does,
    so the state after batch ``b`` is the merge of the snapshot with batches up to ``b``.
    A record's winner changes at ``b`` when ``b``'s best row outranks the best row of
    everything before it; keys and deletes after each batch are running sums of the
    per-batch changes. ``changes`` and ``snapshot`` are narrow events of one table.
    """
    def best(src: int, tag: str) -> F.Column:
        return F.struct(
            F.col(TS).isNull().alias("n"),
            F.coalesce(F.col(TS), F.lit(0).cast("timestamp")).alias("t"),
            F.lit(src).alias("s"),
            F.col(tag).alias("b"),
            F.col(LINE).alias("l"),
            F.coalesce(F.col("is_delete"), F.lit(False)).alias("d"),
        )

    snap = snapshot.withColumn("is_delete", F.lit(False)).groupBy(KEY).agg(
        F.max(best(0, EXPORT_FILE)).alias("_best")
    ).select(KEY, F.lit(0).alias("_src"), F.lit("").alias(BATCH), "_best")
    chg = changes.groupBy(KEY, BATCH).agg(F.max(best(1, BATCH)).alias("_best")).select(
        KEY, F.lit(1).alias("_src"), BATCH, "_best"
    )
    segs = prior_max(snap.unionByName(chg), [KEY], ["_src", BATCH], "_best", "_prev")
    per_key = segs.where(F.col("_src") == 1).select(
        BATCH,
        F.col("_prev").isNull().alias("_new"),
        (F.col("_prev").isNull() | (F.col("_best") > F.col("_prev"))).alias("_won"),
        F.col("_best.d").cast("int").alias("_d_new"),
        F.coalesce(F.col("_prev.d").cast("int"), F.lit(0)).alias("_d_old"),
    )
    per_batch = per_key.groupBy(BATCH).agg(
        F.count_if("_new").alias("_new_keys"),
        F.count_if("_won").alias("keys_changed"),
        F.sum(F.when(F.col("_won"), F.col("_d_new") - F.col("_d_old")).otherwise(0)).alias("_d_delta"),
    )
    rows_in = changes.groupBy(BATCH).agg(F.count(F.lit(1)).alias("rows_in"))
    base_keys = snapshot.select(KEY).distinct().agg(F.count(F.lit(1)).alias("_base")).withColumn("_g", F.lit(0))
    joined = rows_in.join(per_batch, BATCH).withColumn("_g", F.lit(0))
    summed = running_sums(joined, ["_g"], [BATCH], {"_new_cum": "_new_keys", "_d_cum": "_d_delta"})
    keys_after = F.col("_base") + F.col("_new_cum")
    # base_keys is one row (a count), joined on the constant group column.
    return summed.join(F.broadcast(base_keys), "_g").select(
        BATCH,
        F.col("rows_in").cast("bigint").alias("rows_in"),
        keys_after.cast("bigint").alias("keys_after"),
        F.col("keys_changed").cast("bigint").alias("keys_changed"),
        (keys_after - F.col("_d_cum")).cast("bigint").alias("live_after"),
    )


def null_token_report(raw: DataFrame, table_name: str, kind: str) -> DataFrame:
    """Per value column and null token other than the export's own: cells erased by the
    null rule. ``raw`` is a landing table of text cells."""
    from termlake.functions.nulls import EXPORT_NULL

    tokens = [t for t in NULL_TOKENS if t != EXPORT_NULL]
    cols = [c for c, t in raw.dtypes if c.startswith("value_") and t == "string"]
    cells = raw.select(*[F.col(c) for c in cols]).unpivot([], cols, "column_name", "token")
    return (
        cells.where(F.col("token").isin(*tokens))
        .groupBy("column_name", "token")
        .agg(F.count(F.lit(1)).cast("bigint").alias("cells"))
        .select(F.lit(table_name).alias(TABLE), F.lit(kind).alias("kind"), "column_name", "token", "cells")
    )
