"""Connected components of a graph too large for one machine.

Two steps alternate until nothing changes: every node hands its larger neighbours to its
smallest one, then its smaller neighbours and itself. Long chains shorten by a factor each
time, so the number of steps grows with the logarithm of the longest chain. Only minima are
grouped; the edges of a node with very many neighbours are spread by Spark's skew join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlake.llm.tables import stored


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Edges ``(a, b)`` with each ``b`` (and ``a`` itself) tied to the smallest of a's group."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return edges.join(least, "a")


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges (a, b)``: the smallest node it reaches.

    Nodes are of any type that can be ordered. Loops and repeated edges do no harm; a node
    that stands only in a loop is left out, as is every root.
    """
    now = stored(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links"
    )
    before = None
    while True:
        both = now.union(now.select("b", "a"))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = _to_smallest(large.distinct())
        ties = small.select("a", F.col("least").alias("b")).union(small.select("b", "least"))
        now = stored(ties.where("a > b").distinct(), "links")
        state = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
