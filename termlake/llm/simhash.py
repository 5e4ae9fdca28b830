"""Near duplicates by SimHash, linked without comparing pairs.

Each fingerprint is mapped to the number of set bits in each of its 16 four-bit segments.
The Manhattan distance of two such vectors is never more than the Hamming distance of the
fingerprints, so fingerprints that differ in two bits lie at most two steps apart on that
grid, and some grid point lies within one step of both. A fingerprint is therefore entered
at its own grid point and at those one step away, and only points that different
fingerprints share are looked at again.

There the same argument holds for the bits themselves: two fingerprints differ in at most
two bits exactly if some 64-bit value lies within one bit of both. Values in shared grid
points are listed, and those that meet give exact links. A value has 65 fingerprints within
one bit, so no group is larger than that, whatever the number of near copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlake.llm.components import components
from termlake.llm.spans import column_bytes
from termlake.llm.tables import column, free_name, stored

SHINGLE_WORDS = 3
SEED = 42
_BITS = 1 << np.arange(64, dtype=np.uint64)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a UTF-8 text, as a signed number; 0 without words.

    A bit is set if it is set in over half of the XXH64 hashes of the text's shingles of
    ``shingle_words`` words, repeats included, in lower case (A-Z only).
    """
    words = text.lower().split()  # of bytes: splits at ASCII white space alone
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    line = b" ".join(words)
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = [digest(line[a : b - 1], SEED) for a, b in zip([0, *ends[:-k]], ends[k - 1 :])]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 100_000):
        part = np.array(hashes[at : at + 100_000], np.dtype("<u8"))
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = _BITS[2 * votes > len(hashes)]
    return int(np.bitwise_or.reduce(bits, initial=np.uint64(0)).astype(np.int64))


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", digest: str | None = None) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row.

    ``digest`` names a column to add, the XXH64 of the text, which tells rows apart that
    share an id.
    """
    extra = [digest] if digest else []

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = column_bytes(batch.column(1))
            found = [fingerprint(data[a:b].tobytes()) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64()), *batch.columns[2:]], ["doc_id", "fingerprint", *extra])

    rows = docs.select(column(doc_id).cast("bigint").alias("doc_id"), column(text).alias("text"), *[F.xxhash64(column(text)).alias(c) for c in extra])
    return rows.mapInArrow(scan, ", ".join(f"{c} long" for c in ["doc_id", "fingerprint", *extra]))


def _with_grid_point(prints: DataFrame) -> DataFrame:
    """Add ``home``: the set bits of each four-bit segment, counted within the segment's own
    four bits, so that one long holds all 16 coordinates."""
    even, low = 0x5555555555555555, 0x3333333333333333
    next_bit = "shiftrightunsigned(fp, 1)"
    pairs = f"((fp ^ {next_bit}) & {even}) | shiftleft(fp & {next_bit} & {even}, 1)"
    return prints.selectExpr("fp", f"{pairs} as pairs").selectExpr(
        "fp", f"(pairs & {low}) + (shiftrightunsigned(pairs, 2) & {low}) as home"
    )


# The grid point itself, and those one step away with the bits whose flip leads there.
_POINTS = """
    concat(
        array(struct(home as point, cast(null as bigint) as flips)),
        transform(sequence(0, 15), i -> struct(
            home + shiftleft(1L, 4 * i) as point, ~fp & shiftleft(15L, 4 * i) as flips)),
        transform(sequence(0, 15), i -> struct(
            home - shiftleft(1L, 4 * i) as point, fp & shiftleft(15L, 4 * i) as flips))
    )"""
# What a fingerprint becomes there: itself, or itself with one of those bits flipped.
_VALUES = """
    if(flips is null, array(fp),
       transform(filter(transform(sequence(0, 63), i -> shiftleft(1L, i)), bit -> flips & bit != 0), bit -> fp ^ bit))
"""


def links(prints: DataFrame) -> DataFrame:
    """Edges ``(a, b)`` that tie each distinct ``fp`` to all others within two bits.

    The edges reach exactly what all pairs within two bits reach, by way of the smallest
    fingerprint around each shared value.
    """
    entered = _with_grid_point(prints).selectExpr("fp", f"explode({_POINTS}) as at").select("fp", "at.*")
    # A segment with no bit left to set, or to clear, has no step that way.
    entered = entered.where("flips is null or flips != 0")
    shared = entered.groupBy("point").agg(F.min("fp").alias("lo"), F.max("fp").alias("hi")).where("lo < hi").select("point")
    close = entered.join(shared, "point", "left_semi")
    values = close.selectExpr("fp", f"explode({_VALUES}) as value")
    met = values.groupBy("value").agg(F.collect_set("fp").alias("fps"))
    return met.where(F.size("fps") > 1).select(F.explode("fps").alias("a"), F.array_min("fps").alias("b")).where("a != b")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", digest: str | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (long) and ``component_id``, and
    ``digest`` as in ``fingerprints``.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints that differ in
    at most two bits, null only if no document of the group has an id. Texts without words,
    null ones included, have fingerprint 0.
    """
    rows = stored(fingerprints(docs, doc_id, text, digest), "fingerprints")
    prints = rows.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("doc_id").alias("least_id"))
    roots = components(links(prints.select("fp")))
    rooted = stored(
        prints.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "least_id", F.coalesce("root", "fp").alias("root")),
        "fingerprint-groups",
    )
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = rooted.join(least, "root").select("fp", "component_id")
    return rows.join(named, F.col("fingerprint") == F.col("fp")).select(
        "doc_id", "fingerprint", "component_id", *([digest] if digest else [])
    )


def hex_digits(fp: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fp), 16, "0"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without near copies: of each group, the row with the smallest id stays.

    Rows without an id stay, and so do all rows that repeat the smallest id, since nothing
    says which of them is meant. Of rows that repeat another id, only the near copies go.
    """
    gone_id, gone_text = (free_name(docs.columns, c) for c in ("gone_id", "gone_text"))
    gone = near_duplicate_groups(docs, digest="digest").where("doc_id != component_id")
    gone = gone.select(F.col("doc_id").alias(gone_id), F.col("digest").alias(gone_text)).distinct()
    same = (column("doc_id") == column(gone_id)) & (F.xxhash64(column("text")) == column(gone_text))
    return docs.join(gone, same, "left_anti")
