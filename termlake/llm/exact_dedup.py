"""Exact duplicates, found against an index of every text admitted so far.

The index is a Parquet table bucketed and sorted by text digest. New documents are reduced
to one row per digest and joined to it once, bucket by bucket, so the index itself is never
shuffled however large it grows. Texts never leave the scan: only digests and ids are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termlake.llm.tables import column, stored
from termlake.sources.bucketed import bucketed_entry, read_bucketed


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


class DigestIndex:
    """A persistent table ``(digest, keep_id)`` at ``path``, in ``buckets`` buckets.

    Choose ``buckets`` for the size the index shall reach: it is fixed when the first digest
    is written. A later session that names the same path and buckets goes on with it.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.buckets = spark, buckets
        self._place = (spark, path, "digest STRING, keep_id BIGINT", "digest", buckets)

    def table(self) -> DataFrame:
        return read_bucketed(*self._place)

    def admit(self, docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
        """Add the new texts of ``docs`` to the index and say what becomes of each row.

        Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the document that
        stands for this text), ``group_size`` (equal texts in ``docs``), ``kept`` and
        ``text_sha256``. The smallest ``doc_id`` of a new text stays; a text indexed by an
        earlier call keeps the document chosen then. Null ids come after all others. Of rows
        that repeat id and text, all count as kept, since nothing tells them apart. Calling
        again with the same rows changes nothing.
        """
        rows = stored(
            docs.select(
                column(doc_id).cast("bigint").alias("doc_id"),
                F.sha2(normalised(column(text)), 256).alias("text_sha256"),
            ),
            "digests",
        )
        groups = rows.groupBy(F.col("text_sha256").alias("digest")).agg(
            F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
        )
        # The hint keeps the join on the index's own buckets at every size.
        indexed = self.table().select("digest", F.col("keep_id").alias("known"), F.lit(True).alias("old")).hint("merge")
        groups = stored(groups.join(indexed, "digest", "left"), "digest-groups")
        fresh = groups.where("old is null").select("digest", "keep_id")
        with bucketed_entry(*self._place) as name:
            fresh.repartition(self.buckets, "digest").write.insertInto(name)

        chosen = F.when(F.col("old"), F.col("known")).otherwise(F.col("keep_id"))
        groups = groups.select("digest", chosen.alias("keep_id"), "group_size")
        return rows.join(groups, F.col("text_sha256") == F.col("digest")).select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
        )
