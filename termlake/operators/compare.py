"""Record by record comparison of two copies of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlake.columns import ACTION, KEY, TS, q
from termlake.operators.merge import live_rows

LEFT_ONLY, RIGHT_ONLY, DIFFERENT = "left_only", "right_only", "different"


def _compared(df: DataFrame, name: str) -> Column:
    """Times to the millisecond, since exports differ in precision; all else as it is."""
    return F.date_trunc("millisecond", q(name)) if dict(df.dtypes)[name] == "timestamp" else q(name)


def record_differences(left: DataFrame, right: DataFrame, values: Sequence[str], key: str = KEY) -> DataFrame:
    """The records on which two copies with one row per key disagree.

    Returns the key, ``side`` (``left_only``, ``right_only`` or ``different``), ``columns`` (those
    of ``values`` that differ, in order; null for a record on one side alone), ``left_ts`` and
    ``right_ts``. A record whose row is a delete counts as absent, nulls are equal, and a column
    that one copy lacks is null there. A null key is a key like any other.
    """
    sides = []
    for df, name in ((left, "left"), (right, "right")):
        df = df.withColumns({c: F.lit(None) for c in values if c not in df.columns})
        live = live_rows(df) if ACTION in df.columns else df
        row = F.struct(q(TS).alias("ts"), *[_compared(df, c).alias(f"v{i}") for i, c in enumerate(values)])
        sides.append(live.select(q(key).alias(f"{name}_key"), row.alias(name)))
    joined = sides[0].join(sides[1], F.col("left_key").eqNullSafe(F.col("right_key")), "full")
    one, other = F.col("left"), F.col("right")
    differing = F.array_compact(
        F.array(*[F.when(~one[f"v{i}"].eqNullSafe(other[f"v{i}"]), F.lit(c)) for i, c in enumerate(values)])
    )
    side = F.when(other.isNull(), F.lit(LEFT_ONLY)).when(one.isNull(), F.lit(RIGHT_ONLY)).otherwise(F.lit(DIFFERENT))
    return (
        joined.select(
            F.coalesce("left_key", "right_key").alias(key),
            side.alias("side"),
            F.when(one.isNotNull() & other.isNotNull(), differing).alias("columns"),
            one["ts"].alias("left_ts"),
            other["ts"].alias("right_ts"),
        )
        .where(F.col("columns").isNull() | (F.size("columns") > 0))
    )
