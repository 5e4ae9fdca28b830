"""Documents packed into training sequences of a fixed number of tokens.

Documents are dealt out evenly by hash, and each share is packed best-fit: the longest first,
each into the open sequence with the least room that still takes it. Sequences carry the
duplicate clusters and sources of what they hold as bitmaps. A sequence that has a copy of the
document already, or enough of its source, is passed over for the next tightest one. Once the
other sources have too little left to fill the open sequences, a source may have more.

A share holds enough documents to fill its sequences well, and never more for more data.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlake.llm.places import NO_ID
from termlake.llm.spans import SpanHash, runs
from termlake.llm.tables import column, stored
from termlake.llm.vocabulary import library_encoder

SEQUENCE_TOKENS = 4096
#: A sequence takes no more of a source that has this share of its tokens, if others can fill it.
SOURCE_SHARE = 0.5
#: Documents packed together, on average.
SHARE_DOCS = 20_000
_LENGTHS = "doc_id long, source string, digest long, cluster long, n_tokens long"
_PACKED = "sequence long, offset long, doc_id long, start long, n_tokens long, digest long"


def best_fit(sizes: list[int], clusters: list[int], sources: list[int], capacity: int, source_share: float = SOURCE_SHARE) -> list[int]:
    """A bin for each item, whose ``sizes`` descend and are at most ``capacity``.

    Clusters and sources are small numbers; cluster -1 conflicts with nothing. No bin holds two
    items of a cluster. A bin with ``source_share`` of a source is closed to it while the items
    left of other sources could fill all that is free in open bins.
    """
    room: list[int] = []  # open bins in the order of what is left in them, then of their number
    held_clusters: list[int] = []
    full_sources: list[int] = []  # one bit for each source that has its share
    tokens: dict[tuple[int, int], int] = {}  # by bin and source
    waiting, waiting_of = sum(sizes), Counter()
    for size, source in zip(sizes, sources):
        waiting_of[source] += size
    found, before, free, past_all = [], None, 0, capacity + 1 << 32
    for item in zip(sizes, clusters, sources):
        size, cluster, source = item
        cluster_bit = 1 << cluster if cluster >= 0 else 0
        # A copy of the last item finds all closed that was closed to that one, and its bin too.
        if not cluster_bit or item != before:
            resume = [size << 32, size << 32]
        for lifted in range(2 if free > waiting - waiting_of[source] else 1):
            at, source_bit = bisect_left(room, resume[lifted]), 0 if lifted else 1 << source
            while at < len(room):
                n = room[at] & 0xFFFFFFFF
                if not (held_clusters[n] & cluster_bit or full_sources[n] & source_bit):
                    break
                at += 1
            resume[lifted] = room[at] if at < len(room) else past_all
            if at < len(room):
                left = (room.pop(at) >> 32) - size
                free -= size
                break
        else:
            n, left = len(held_clusters), capacity - size
            held_clusters.append(0)
            full_sources.append(0)
            free += left
        before = item
        waiting -= size
        waiting_of[source] -= size
        held_clusters[n] |= cluster_bit
        tokens[n, source] = tokens.get((n, source), 0) + size
        if tokens[n, source] >= source_share * capacity:
            full_sources[n] |= 1 << source
        if left:
            insort(room, left << 32 | n)
        found.append(n)
    return found


def lengths(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``doc_id, source, digest, cluster, n_tokens`` of every row, one end token included.

    ``digest`` is the XXH64 of the text, which tells rows apart that share an id. Texts with the same words in the same order are one duplicate cluster. Null counts as empty.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(vocabulary)
        for batch in batches:
            for at, texts in runs(batch.column(3)):
                words = SpanHash(texts.span_hash()(texts.starts, texts.ends))
                cluster = words(texts.first[:-1], texts.first[1:]).view(np.int64)
                part = batch.slice(at, texts.n)
                columns = [*part.columns[:3], pa.array(cluster), pa.array(encoder.sizes(texts) + 1)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "source", "digest", "cluster", "n_tokens"])

    rows = docs.select(
        column(doc_id).cast("bigint").alias("doc_id"),
        column(source).cast("string").alias("source"),
        F.xxhash64(column(text)).alias("digest"),
        column(text).alias("text"),
    )
    return rows.mapInArrow(scan, _LENGTHS)


def packed(measured: DataFrame, capacity: int = SEQUENCE_TOKENS, source_share: float = SOURCE_SHARE) -> DataFrame:
    """Where each document of ``measured``, the rows of ``lengths``, goes.

    Returns ``sequence``, ``offset`` (tokens before it in the sequence), ``doc_id``, ``start``
    (tokens of the document before this piece), ``n_tokens`` and ``digest``. A document longer than
    ``capacity`` fills whole sequences, and its rest is packed as any other; all others are
    in one piece. Every token is placed once. Null sources count as one source. No rows give no rows.
    """
    measured = stored(measured, "document-lengths")
    shares = -(-measured.count() // SHARE_DOCS) or 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share = pa.Table.from_batches(batches, schema) if (batches := [b for b in batches if b.num_rows]) else None
        if share is None:
            return
        share = share.sort_by([("cluster", "ascending"), ("doc_id", "ascending"), ("source", "ascending")])
        doc, total = share.column("doc_id").combine_chunks(), share.column("n_tokens").to_numpy()
        cluster = np.unique(share.column("cluster").to_numpy(), return_inverse=True)[1]
        source = share.column("source").combine_chunks().dictionary_encode("encode").indices.to_numpy()
        whole = total // capacity
        rest = np.flatnonzero(total % capacity)
        rest = rest[np.lexsort((source[rest], cluster[rest], -(total[rest] % capacity)))]
        size = total[rest] % capacity
        bins = np.array(best_fit(size.tolist(), _shared(cluster[rest]).tolist(), source[rest].tolist(), capacity, source_share), np.int64)

        full = np.repeat(np.arange(len(total)), whole)
        nth = np.arange(len(full)) - np.repeat(np.cumsum(whole) - whole, whole)
        order = np.argsort(bins, kind="stable")
        ends = np.cumsum(size[order])
        opens = np.searchsorted(bins[order], bins[order])
        offset = ends - size[order] - (ends - size[order])[opens]
        n_bins = int(bins.max(initial=-1)) + 1
        first = TaskContext.get().partitionId() << 32
        row = np.concatenate([full, rest[order]])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(first + np.concatenate([n_bins + np.arange(len(full)), bins[order]])),
                pa.array(np.concatenate([np.zeros(len(full), np.int64), offset])),
                doc.take(pa.array(row)),
                pa.array(np.concatenate([nth * capacity, (whole * capacity)[rest[order]]])),
                pa.array(np.concatenate([np.full(len(full), capacity), size[order]])),
                share.column("digest").combine_chunks().take(pa.array(row)),
            ],
            [f.split()[0] for f in _PACKED.split(", ")],
        )

    schema = pa.schema([("doc_id", pa.int64()), ("source", pa.string()), ("digest", pa.int64()), ("cluster", pa.int64()), ("n_tokens", pa.int64())])
    return measured.repartition(shares, F.xxhash64("doc_id", "cluster")).mapInArrow(pack, _PACKED)


def with_tokens(places: DataFrame, docs: DataFrame, vocabulary: str, end_id: int = 0, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``packed`` for ``docs`` with ``ids``, the token ids of each piece.

    The pieces of a sequence, in the order of ``offset``, are what a model is trained on. The
    last piece of a document ends with ``end_id``.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(vocabulary)
        for batch in batches:
            for at, texts in runs(batch.column(2)):
                ids, bounds = encoder(texts)
                ended = np.insert(ids, bounds[1:], end_id).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(bounds + np.arange(len(bounds)), pa.int32()), pa.array(ended))
                part = batch.slice(at, texts.n)
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), lists], ["own_id", "own_digest", "own_ids"])

    own = F.coalesce(column(doc_id).cast("bigint"), F.lit(NO_ID))
    rows = docs.select(own.alias("own_id"), F.xxhash64(column(text)).alias("own_digest"), column(text).alias("text"))
    # Rows that repeat an id and a text count once here; the join goes by the same keys, so that
    # the ids are shuffled no second time.
    encoded = rows.mapInArrow(scan, "own_id long, own_digest long, own_ids array<int>").dropDuplicates(["own_id", "own_digest"])
    same = (F.coalesce("doc_id", F.lit(NO_ID)) == F.col("own_id")) & (F.col("digest") == F.col("own_digest"))
    piece = F.slice("own_ids", (F.col("start") + 1).cast("int"), F.col("n_tokens").cast("int"))
    return places.join(encoded, same).select(*places.columns, piece.alias("ids"))


def _shared(cluster: np.ndarray) -> np.ndarray:
    """Small numbers for the clusters with several items, and -1 for items on their own."""
    _, which, count = np.unique(cluster, return_inverse=True, return_counts=True)
    return np.where(count > 1, np.cumsum(count > 1) - 1, -1)[which]
