"""A corpus as one long sequence of token ids, in files of packed blocks.

Documents are laid out in ascending order of their id, each followed by an end token. The
sequence is stored as Parquet rows of a few hundred thousand ids each: any store that Spark
writes to will do, and a lost task is written again without a trace.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termlake.llm.packed_ints import pack, unpack
from termlake.llm.spans import runs
from termlake.llm.tables import column
from termlake.llm.vocabulary import library_encoder

#: A row is closed with the document that brings it to this many ids.
ROW_IDS = 1 << 18
_SCHEMA = "part int, part_start long, doc_ids array<long>, n_tokens array<long>, ids binary"


def write_tokens(
    docs: DataFrame, path: str, vocabulary: str, end_id: int = 0, doc_id: str = "doc_id", text: str = "text"
) -> None:
    """Encode every text with the tokenizer file ``vocabulary`` and write the ids to ``path``.

    A null text has the end token alone. Null ids come first; rows that share an id are put
    in the order of their texts.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = library_encoder(vocabulary), TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        sizes: list[np.ndarray] = []
        ids: list[np.ndarray] = []

        def row() -> pa.RecordBatch:
            values = [part, start, doc_ids, np.concatenate(sizes).tolist(), pack(np.concatenate(ids))]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], t) for v, t in zip(values, (pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()))],
                ["part", "part_start", "doc_ids", "n_tokens", "ids"],
            )

        for batch in batches:
            for at, texts in runs(batch.column(1)):
                found, bounds = encoder(texts)
                ids.append(np.insert(found, bounds[1:], end_id))
                sizes.append(np.diff(bounds) + 1)
                doc_ids += batch.column(0).slice(at, texts.n).to_pylist()
                if (held := sum(map(len, ids))) >= ROW_IDS:
                    yield row()
                    start += held
                    doc_ids, sizes, ids = [], [], []
        if doc_ids:
            yield row()

    rows = docs.select(column(doc_id).cast("bigint").alias("doc_id"), column(text).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(scan, _SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (ids before it in the whole
    sequence), ``n_tokens`` and ``ids``, end token included."""
    return _documents(spark, path, "ids array<long>", pa.list_(pa.int64()), lambda ids: ids)


def checksums(spark: SparkSession, path: str) -> DataFrame:
    """As ``read_tokens``, with ``ids_crc32`` in place of the ids: the unsigned CRC-32 of
    them as little-endian 32-bit integers."""
    return _documents(spark, path, "ids_crc32 long", pa.int64(), lambda ids: crc32(ids.astype("<u4").tobytes()))


def _documents(spark: SparkSession, path: str, field: str, kind: pa.DataType, made) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, part_start, doc_ids, sizes, packed in zip(*[c for c in batch.to_pydict().values()]):
                ids, ends = unpack(packed), np.cumsum(sizes)
                starts = ends - sizes
                values = [made(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(sizes), pa.int32()), pa.array(doc_ids, pa.int64()), pa.array(starts + part_start), pa.array(sizes, pa.int64()), pa.array(values, kind)],
                    ["part", "doc_id", "start", "n_tokens", field.split()[0]],
                )

    rows = spark.read.schema(_SCHEMA).parquet(path)
    # One row for each write task, so the running sum over them may be taken in one place.
    ends = rows.groupBy("part").agg(F.max(F.col("part_start") + F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = ends.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    read = rows.mapInArrow(scan, f"part int, doc_id long, start long, n_tokens long, {field}")
    return read.join(before, "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", field.split()[0])
