"""Scans over an ordered sequence that stay spread when one group is huge.

A running aggregate "over the rows of my group that come before me" is a window with
``partitionBy(group)``, which puts a whole group into one task. Change feeds have hot
records, so these helpers instead range-partition on the full order (a hot group then
spans many tasks), scan each range locally and carry the result of earlier ranges in with
a small per-range summary. The ranged rows are checkpointed to the session's shared
checkpoint directory so both passes see the same ranges.

Ranges shuffle and store the rows several times, which only large groups need. A caller
can find those with :func:`large_groups` and scan the others with ``spread=False``: a plain
window, which shuffles rows once, or not at all if their groups already lie together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termlake.columns import q
from termlake.workspace import checkpoint_root

_PID = "_pid"
# Spark's windows buffer this many rows of a group before they spill: a group of no more is
# never worth spreading, however few rows the other tasks have.
SMALL_GROUP = 4096


def _partitions(df: DataFrame) -> int:
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return max(int(conf), 1)


def large_groups(df: DataFrame, group: Sequence[str]) -> Column | None:
    """A condition that holds for rows of groups with more rows than a task's usual share.

    None if there is no such group. There are fewer of them than shuffle partitions. They are
    found by their hash in one pass that shuffles only a sketch for each task; a row of another
    group with the same hash is taken for one of theirs.
    """
    tasks = _partitions(df)
    hashed = F.xxhash64(*[q(c) for c in group])
    found = df.select(hashed.alias("_group")).agg(
        F.count(F.lit(1)).alias("rows"), F.expr(f"approx_top_k(_group, {min(tasks, 10_000)})").alias("top")
    ).first()
    share = max(found["rows"] / tasks, SMALL_GROUP)
    large = [t["item"] for t in found["top"] if t["count"] > share]
    return hashed.isin(large) if large else None


def ranged(df: DataFrame, order: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Rows range-partitioned and sorted on ``order``, tagged with their range number."""
    checkpoint_root(df.sparkSession)
    n = partitions or _partitions(df)
    cols = [F.col(c).asc_nulls_first() for c in order]
    out = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    return out.withColumn(_PID, F.spark_partition_id()).checkpoint(eager=True)


def prior_max(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    partitions: int | None = None,
    spread: bool = True,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same group strictly earlier
    in ``order`` (nulls skipped; null when there is none). Of rows that are equal in
    ``order``, any may count as the earlier one."""
    if not spread:
        whole = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(out, F.max(value).over(whole))
    r = ranged(df, [*group, *order], partitions)
    before = Window.partitionBy(_PID, *group).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = r.withColumn("_local", F.max(value).over(before))
    seg = r.groupBy(_PID, *group).agg(F.max(value).alias("_seg"))
    earlier = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    carry = seg.select(_PID, *group, F.max("_seg").over(earlier).alias("_carry"))
    return (
        local.join(carry, [_PID, *group], "left")
        .withColumn(out, F.greatest("_local", "_carry"))
        .drop("_local", "_carry", _PID)
    )


def previous_value(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    partitions: int | None = None,
    spread: bool = True,
    backwards: bool = False,
) -> DataFrame:
    """Add ``out``: ``value`` of the row just before in ``order`` within the same group, or of
    the row just after if the rows are read ``backwards``."""
    near, nearest = (F.lead, F.min) if backwards else (F.lag, F.max)
    if not spread:
        return df.withColumn(out, near(value).over(Window.partitionBy(*group).orderBy(*order)))
    r = ranged(df, [*group, *order], partitions)
    w = Window.partitionBy(_PID, *group).orderBy(*order)
    local = r.withColumn("_local", near(value).over(w)).withColumn("_first", near(F.lit(True)).over(w).isNull())
    last = r.groupBy(_PID, *group).agg(
        nearest(F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))).alias("_last")
    )
    passed = F.col(_PID).desc() if backwards else F.col(_PID)
    earlier = Window.partitionBy(*group).orderBy(passed).rowsBetween(Window.unboundedPreceding, -1)
    carry = last.select(_PID, *group, nearest("_last").over(earlier)["_v"].alias("_carry"))
    return (
        local.join(carry, [_PID, *group], "left")
        .withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_local")))
        .drop("_local", "_first", "_carry", _PID)
    )


def with_position(ordered: DataFrame, order: Sequence[Column], position: str) -> DataFrame:
    """Add a 1-based global position in ``order``, without a one-task window.

    The sorted rows are checkpointed with their partition and in-partition index, so both
    passes see the same partitioning; partition offsets are a running sum over one small
    row per partition. The result keeps the sorted ranges: reading its partitions in turn
    gives the rows in ``order``.
    """
    checkpoint_root(ordered.sparkSession)
    cols = ordered.columns
    tagged = ordered.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias(_PID),
        F.monotonically_increasing_id().alias("_mid"),
    ).checkpoint(eager=True)
    local = F.col("_mid") - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    sizes = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PID, F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    # One row per partition of the sorted data: bounded by the partition count. The
    # broadcast join keeps the checkpointed ranges and their row order, so the ranges
    # stay in global order and only a local sort (no second shuffle) restates it.
    return (
        tagged.join(F.broadcast(offsets), _PID)
        .select(*[F.col("`" + c + "`") for c in cols], (F.col("_off") + local + 1).cast("bigint").alias(position))
        .sortWithinPartitions(position)
    )


def running_sum(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    partitions: int | None = None,
    spread: bool = True,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same group up to and including
    this one in ``order``."""
    return running_sums(df, group, order, {out: value}, partitions, spread)


def running_sums(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    sums: dict[str, str],
    partitions: int | None = None,
    spread: bool = True,
) -> DataFrame:
    """Add one running sum per ``{out: value}`` entry, all in one ordered scan."""
    if not spread:
        whole = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return df.select("*", *[F.sum(value).over(whole).alias(out) for out, value in sums.items()])
    r = ranged(df, [*group, *order], partitions)
    upto = Window.partitionBy(_PID, *group).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    names = list(sums)
    local = r.select("*", *[F.sum(sums[o]).over(upto).alias(f"_local{i}") for i, o in enumerate(names)])
    seg = r.groupBy(_PID, *group).agg(*[F.sum(sums[o]).alias(f"_seg{i}") for i, o in enumerate(names)])
    earlier = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    carry = seg.select(
        _PID, *group, *[F.sum(f"_seg{i}").over(earlier).alias(f"_carry{i}") for i in range(len(names))]
    )
    joined = local.join(carry, [_PID, *group], "left")
    for i, o in enumerate(names):
        joined = joined.withColumn(o, F.col(f"_local{i}") + F.coalesce(F.col(f"_carry{i}"), F.lit(0)))
    helpers = [f"_{kind}{i}" for i in range(len(names)) for kind in ("local", "carry")]
    return joined.drop(*helpers, _PID)
