"""A share of the corpus drawn so that it resembles a target, by hashed word features.

Texts are split into words by a pre-tokenizer, and every word and pair of neighbouring words
falls into one of a fixed number of buckets. How much more often the target has a bucket than
the corpus is the bucket's gain, and a document's weight is the mean gain of its features. A
random number from its id is added to the weight, so that the highest scores are a draw by
importance without replacement, the same in every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import repeat
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import PreTokenizedString, Regex
from tokenizers.pre_tokenizers import Split

from termlake.llm.spans import byte_runs
from termlake.llm.tables import column, free_name, stored
from termlake.operators.ordered import with_position

BUCKETS = 10_000
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Of 100 documents long enough, so many are drawn.
PERCENT = 25
# Texts are pre-tokenized in blocks of about this many bytes, cut where no word is.
_BLOCK = 1 << 20
_FEATURES = "doc_id long, digest long, n_words long, buckets binary"


@cache
def _splitter() -> Split:
    """Splits lower-case text into its runs of letters, digits and non-ASCII characters."""
    return Split(Regex(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "removed", invert=True)


_APART = np.ones(128, bool)  # ASCII characters that no word has, once in lower case
_APART[[*range(0x30, 0x3A), *range(0x61, 0x7B)]] = False
_BETWEEN = bytes(np.flatnonzero(_APART))


def _blocks(text: bytes) -> Iterator[bytes]:
    """The text in blocks that end where no word is cut."""
    at = 0
    while at < len(text):
        to = at + _BLOCK
        while to < len(text) and text[to] not in _BETWEEN:
            to += 1
        yield text[at:to]
        at = to


def features(text: bytes) -> tuple[int, np.ndarray]:
    """How many words a UTF-8 text has, and the bucket of each word and pair of neighbours."""
    text = text.lower()  # of bytes: A-Z alone
    words = []
    for block in _blocks(text):
        split = PreTokenizedString(block.decode())
        _splitter().pre_tokenize(split)
        words += [block[a:b] for _, (a, b), _ in split.get_splits("original", "byte")]
    alone = list(map(crc32, words))
    pairs = list(map(crc32, words[1:], map(crc32, repeat(b" "), alone)))
    return len(words), np.array(alone + pairs, np.int64) % BUCKETS


def featured(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``digest`` (of the text), ``n_words`` and ``buckets`` of every row: a 16-bit
    number for each feature. A null text has no words."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, bounds in byte_runs(batch.column(2)):
                held, part = data.tobytes(), batch.slice(at, len(bounds) - 1)
                found = [features(held[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                columns = [pa.array([n for n, _ in found], pa.int64()), pa.array([b.astype("<u2").tobytes() for _, b in found], pa.binary())]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *columns], ["doc_id", "digest", "n_words", "buckets"])

    rows = docs.select(column(doc_id).cast("bigint").alias("doc_id"), F.xxhash64(column(text)).alias("digest"), column(text).alias("text"))
    return rows.mapInArrow(scan, _FEATURES)


def histogram(found: DataFrame) -> np.ndarray:
    """How many features of the rows of ``featured`` lie in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, data, _ in byte_runs(batch.column(0)):
                sums += np.bincount(data.view("<u2"), minlength=BUCKETS)
        held = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(sums[held])], ["bucket", "n"])

    sums = np.zeros(BUCKETS, np.int64)
    for row in found.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        sums[row["bucket"]] = row["n"]  # one row for each bucket
    return sums


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, 1000 times the logarithm of how much more often the target has it.

    Every bucket counts once more than it occurs, so that none has a count of zero.
    """
    held, wanted = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([floor(1000 * log((t + 1) * held / ((s + 1) * wanted))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def chance(doc_id: int | None, seed: int = 7) -> int:
    """1000 times a Gumbel-distributed number that depends on the id alone; null is ``null``."""
    drawn = int(sha256(f"{seed}:{'null' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return floor(-1000 * log(-log((drawn + 0.5) / 2**32)))


def _scored(found: DataFrame, gain: np.ndarray, seed: int) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, bounds in byte_runs(batch.column(3)):
                part, ends = batch.slice(at, len(bounds) - 1), bounds // 2
                sums = np.concatenate([[0], np.cumsum(gain[data.view("<u2")])])[ends]
                n = np.diff(ends)
                weight = np.diff(sums) // np.maximum(n, 1)
                score = weight + np.array([chance(i, seed) for i in part.column(0).to_pylist()], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:3], pa.array(n), pa.array(weight), pa.array(score)],
                    ["doc_id", "digest", "n_words", "n_features", "weight", "score"],
                )

    return found.mapInArrow(scan, "doc_id long, digest long, n_words long, n_features long, weight long, score long")


def importance(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = 7, doc_id: str = "doc_id", text: str = "text", target_text: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_features``, ``weight``, ``score``, ``rank``,
    and ``digest``, the XXH64 of its text.

    ``rank`` counts the documents drawn from 1, the highest score first and of equal ones the
    smaller id; it is null for the others. A null id comes last. Of rows that repeat an id and
    a text, each is drawn or not on its own. Without a target text all gains are those of
    smoothing alone.
    """
    found = stored(featured(docs, doc_id, text), "word-features")
    wanted = featured(target.select(F.lit(0).alias("id"), column(target_text).alias("text")), "id", "text")
    scored = stored(_scored(found, gains(histogram(found), histogram(wanted)), seed), "importance")
    ready = F.col("n_words") >= LEAST_WORDS
    drawn = percent * scored.where(ready).count() // 100
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("digest")]
    ranked = with_position(scored.where(ready), order, "rank").withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    others = scored.where(~ready).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.union(others).select("doc_id", "n_features", "weight", "score", "rank", "digest")


def resampled(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = 7) -> DataFrame:
    """The documents drawn, with all of their columns. Rows that repeat an id and a text come
    together if one of them is drawn."""
    drawn_id, drawn_text = (free_name(docs.columns, c) for c in ("drawn_id", "drawn_text"))
    drawn = importance(docs, target, percent, seed).where("rank is not null")
    drawn = drawn.select(F.col("doc_id").alias(drawn_id), F.col("digest").alias(drawn_text))
    same = column("doc_id").eqNullSafe(column(drawn_id)) & (F.xxhash64(column("text")) == column(drawn_text))
    return docs.join(drawn, same, "left_semi")
