"""What a chain of incremental runs held after each of its runs, without repeating them.

Run ``k`` merges the change rows of batches landed by its time whose change time is null or at
or after the time of run ``k - 1``; the first run takes the snapshot. Each change row is thus
read by an unbroken range of runs, and from the first of them on it competes for its record.
All copies follow from one ranking of the rows, by counting over which runs each stays the
winner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termlake.columns import BATCH, EXPORT_FILE, KEY, LINE, TS
from termlake.functions.zones import landed_at

_CHAIN = ["table_name", "run"]


def _times_before(moment: Column, inclusive: bool) -> Column:
    """How many of the ascending times in ``seen`` lie before ``moment``."""
    return F.size(F.filter("seen", lambda t: t <= moment if inclusive else t < moment))


def with_reading_runs(changes: DataFrame, seen: DataFrame) -> DataFrame:
    """``changes`` with ``first_run`` and ``last_run`` that read each row, counted from 1, out of
    ``runs``; the first is greater than the last if none has read it.

    ``seen (table_name, seen)`` has the ascending times of each table's runs, one row a table.
    """
    n = F.size("seen")
    known = changes.join(F.broadcast(seen), "table_name")
    landed = F.greatest(_times_before(landed_at(F.col(BATCH)), False) + 1, F.lit(2))
    fresh = F.when(F.col(TS).isNull(), n).otherwise(F.least(_times_before(F.col(TS), True) + 1, n))
    return known.withColumns({"first_run": landed, "last_run": fresh, "runs": n}).drop("seen")


def _by_run(ranges: DataFrame, start: str, end: str) -> DataFrame:
    return ranges.withColumn("run", F.explode(F.sequence(F.col(start), F.col(end))))


def copies_held(snapshot: DataFrame, changes: DataFrame, seen: DataFrame) -> DataFrame:
    """One row for each table and run: ``changes_read``, ``rows_held``, ``rows_deleted`` and
    ``newest_ts`` of the copy it published.

    ``snapshot`` and ``changes`` are narrow events (table, key, arrival, change time, delete
    flag). Until a run reads a change, the copy is the snapshot with its repeated keys.
    """
    read = with_reading_runs(changes, seen).where("first_run <= last_run")
    counts = read.groupBy("table_name", "first_run", "last_run").agg(F.count(F.lit(1)).alias("n"))
    counts = _by_run(counts, "first_run", "last_run").groupBy(*_CHAIN).agg(F.sum("n").alias("changes_read"))

    def row(source: int, tag: str, deleted: Column) -> Column:
        """Greatest for the row that wins a merge."""
        return F.struct(
            F.col(TS).isNull().alias("open"), F.col(TS).alias("ts"), F.lit(source).alias("source"),
            F.col(tag).alias("tag"), F.col(LINE).alias("line"), deleted.alias("deleted"),
        )

    first = snapshot.join(F.broadcast(seen), "table_name").withColumns({"first_run": F.lit(1), "runs": F.size("seen")})
    held = ["table_name", KEY, "first_run", "runs"]
    rows = first.select(*held, row(0, EXPORT_FILE, F.lit(False)).alias("row"))
    rows = rows.unionByName(read.select(*held, row(1, BATCH, F.col("is_delete")).alias("row")))
    # At most one row for each record and run is left, however often a record changes.
    best = rows.groupBy(*held).agg(F.max("row").alias("row"))
    runs = Window.partitionBy("table_name", KEY).orderBy("first_run")
    leading = best.withColumn("before", F.max("row").over(runs.rowsBetween(Window.unboundedPreceding, -1)))
    winners = leading.where("before is null or row > before")
    winners = winners.withColumn("last_run", F.coalesce(F.lead("first_run").over(runs) - 1, F.col("runs")))
    measures = [F.count(F.lit(1)).alias("rows_held"), F.sum(F.col("row.deleted").cast("bigint")).alias("rows_deleted"), F.max("row.ts").alias("newest_ts")]
    spans = winners.groupBy("table_name", "first_run", "last_run").agg(*measures)
    merged = _by_run(spans, "first_run", "last_run").groupBy(*_CHAIN).agg(
        *[f(c).alias(c) for f, c in ((F.sum, "rows_held"), (F.sum, "rows_deleted"), (F.max, "newest_ts"))]
    )
    whole = snapshot.groupBy("table_name").agg(F.count(F.lit(1)).alias("whole_rows"), F.max(TS).alias("whole_ts"))

    every = seen.select("table_name", F.posexplode("seen").alias("run", "at")).select("table_name", (F.col("run") + 1).alias("run"))
    joined = every.join(counts, _CHAIN, "left").join(merged, _CHAIN, "left").join(whole, "table_name", "left")
    so_far = Window.partitionBy("table_name").orderBy("run")  # a row for each run, whatever the data
    unmerged = F.sum(F.coalesce("changes_read", F.lit(0))).over(so_far) == 0
    return joined.select(
        *_CHAIN,
        F.coalesce("changes_read", F.lit(0)).cast("bigint").alias("changes_read"),
        F.coalesce(F.when(unmerged, F.col("whole_rows")).otherwise(F.col("rows_held")), F.lit(0)).cast("bigint").alias("rows_held"),
        F.when(unmerged, F.lit(0)).otherwise(F.coalesce("rows_deleted", F.lit(0))).cast("bigint").alias("rows_deleted"),
        F.when(unmerged, F.col("whole_ts")).otherwise(F.col("newest_ts")).alias("newest_ts"),
    )
