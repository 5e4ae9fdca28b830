"""Document quality from a conditional random field over lines.

Every line is described by its own look and that of its neighbours, and a linear chain of two
states, good and bad, runs through the lines of a document. The chance that a line is good,
given all lines, comes from the forward and backward messages along the chain; a document's
quality is the mean of these chances, weighted by the length of the lines.

The messages of all chains are worked out at once: partial products of the chains' 2 x 2
matrices double in length with each step, so that a text of a million lines takes 20 steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlake.llm.spans import SpanHash, Texts, mix, repeated, runs
from termlake.llm.tables import column

#: Documents with a label that the field is fitted on at most, and lines of each.
TRAINING_DOCS, TRAINING_LINES = 6_000, 60
#: From this score on, a document is predicted to be good.
THRESHOLD = 0.3
_STEPS, _RATE, _WEIGHT_DECAY = 300, 0.05, 1e-3

_KINDS = np.zeros(256, np.uint8)  # of bytes: 1 lower case and non-ASCII, 2 upper case, 3 digits, 4 marks of a sentence, 5 other signs
_KINDS[0x21:0x80] = 5
_KINDS[0x61:0x7B] = _KINDS[0x80:] = 1
_KINDS[0x41:0x5B] = 2
_KINDS[0x30:0x3A] = 3
_KINDS[list(b".,;:?'\"()-")] = 4
_OWN = 14  # features of a line itself


def line_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each line of a run of texts: its features, its length in bytes and its text's number.

    An empty text has one empty line.
    """
    starts, ends, owner = texts.lines()
    n_bytes = ends - starts
    low, high = np.searchsorted(texts.starts, starts), np.searchsorted(texts.starts, ends)
    n_words, spans = high - low, texts.span_hash()

    def share(flags: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags)])
        return (sums[b] - sums[a]) / np.maximum(b - a, 1)

    kinds, own = _KINDS[texts.data], mix(np.arange(1, texts.n + 1, dtype=np.uint64))
    words, text = spans(texts.starts, texts.ends), texts.word_text
    at = np.arange(max(0, len(words) - 2))
    at = at[text[at] == text[at + 2]]
    triple = np.zeros(len(words), bool)  # begins three words that the text has again
    triple[at] = repeated(SpanHash(words)(at, at + 3) ^ own[text[at]])[0]
    same = np.zeros(len(words), bool)  # equals the word before it
    same[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    again = repeated(spans(starts, ends) ^ own[owner])[0] & (n_words > 0)
    ends_odd = kinds[texts.ends - 1] == 5 if len(words) else np.zeros(0, bool)
    size = texts.ends - texts.starts
    signs = np.concatenate([[0], np.cumsum(kinds >= 4)])
    features = [
        np.log1p(np.diff(texts.bounds))[owner],
        np.log1p(n_bytes),
        np.log1p(n_words),
        share(size, low, high),
        share(size <= 3, low, high),
        *(share(kinds == kind, starts, ends) for kind in (2, 3, 4, 5)),
        share(ends_odd, low, high),
        share(signs[texts.ends] - signs[texts.starts] == size, low, high),
        share(triple, low, high),
        share(same, low, high),
        again,
    ]
    return np.stack(features, axis=1).astype(np.float64), n_bytes, owner


def with_neighbours(features: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The features of each line, those of the lines around it, whether there are any, and 1."""
    before, after = np.zeros_like(features), np.zeros_like(features)
    joined = owner[1:] == owner[:-1]
    before[1:][joined], after[:-1][joined] = features[:-1][joined], features[1:][joined]
    first, last = np.append(True, ~joined), np.append(~joined, True)
    return np.column_stack([features, before, after, first, last, np.ones(len(features))])


def _products(steps: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """For each place, the product of the matrices from its chain's start up to it.

    ``depth`` counts the places before it in the chain. Products are scaled, since only the
    ratio of their entries matters.
    """
    done, length = steps.copy(), 1
    while length <= depth.max(initial=0):
        at = np.flatnonzero(depth >= length)
        both = done[at - length] @ done[at]
        done[at] = both / both.max(axis=(1, 2), keepdims=True)
        length *= 2
    return done


def marginals(evidence: np.ndarray, change: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chance of each line to be good, and that of each pair of states (bad is 0) for a line
    and the one before it; the latter is 0 for a chain's first line.

    ``evidence`` speaks for good, and ``change`` holds the 2 x 2 scores of passing from one
    state to the next. Lines of one chain stand together and share an ``owner``.
    """
    n = len(evidence)
    first = np.append(True, owner[1:] != owner[:-1])
    begins = np.flatnonzero(first)
    size = np.diff(np.append(begins, n))
    depth = np.arange(n) - np.repeat(begins, size)
    states = np.exp(np.stack([-np.maximum(evidence, 0), np.minimum(evidence, 0)], axis=1))
    steps = np.exp(change)[None] * states[:, None, :]
    steps[first] = states[first][:, None, :]
    forward = _products(steps, depth)[:, 0]
    # Backward, the line itself doesn't count: the product runs from the next one to the end.
    turned = np.concatenate([steps[1:], np.ones((1, 2, 2))])
    turned[np.append(begins[1:], n) - 1] = 1
    to_end = np.repeat(size, size) - 1 - depth
    backward = _products(turned[::-1].transpose(0, 2, 1), to_end[::-1])[::-1].transpose(0, 2, 1).sum(axis=2)
    good = forward * backward
    good = good[:, 1] / good.sum(axis=1)
    pairs = np.zeros((n, 2, 2))
    inner = np.flatnonzero(~first)
    pairs[inner] = forward[inner - 1][:, :, None] * steps[inner] * backward[inner][:, None, :]
    pairs[inner] /= pairs[inner].sum(axis=(1, 2), keepdims=True)
    return good, pairs


@dataclass
class LineField:
    """A fitted field: a weight for each feature, the scores of state changes, and the slope and
    offset that turn a document's mean into its score."""

    weights: np.ndarray
    change: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def means(self, features: np.ndarray, n_bytes: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """The mean chance of each text's lines to be good, by their length."""
        evidence = np.clip(with_neighbours(features, owner) @ self.weights, -30, 30)
        good, _ = marginals(evidence, self.change, owner)
        weight = n_bytes + 1.0  # for the line's end, so that an empty text has a weight too
        return np.bincount(owner, good * weight) / np.bincount(owner, weight)

    def scores(self, features: np.ndarray, n_bytes: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """The chance of each text to be good."""
        return 1 / (1 + np.exp(-self.slope * _log_odds(self.means(features, n_bytes, owner)) - self.offset))


def _log_odds(chance: np.ndarray) -> np.ndarray:
    chance = np.clip(chance, 1e-4, 1 - 1e-4)
    return np.log(chance / (1 - chance))


def _descend(gradient, start: np.ndarray) -> np.ndarray:
    """The place that many small steps against the gradient lead to (Adam's method)."""
    at, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for step in range(1, _STEPS + 1):
        slope = gradient(at)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        at -= _RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return at


def fitted(features: np.ndarray, n_bytes: np.ndarray, owner: np.ndarray, good: np.ndarray) -> LineField:
    """A field fitted on texts whose lines all count as ``good`` (one flag for each text) or
    all as bad. Every text has the same say, however many lines it has."""
    if not len(good):
        return LineField(np.zeros(3 * _OWN + 3), np.zeros((2, 2)))
    inputs, label = with_neighbours(features, owner), good[owner].astype(np.float64)
    share = 1 / np.bincount(owner)[owner] / len(good)
    scale = inputs.std(axis=0)
    scale[scale < 1e-6] = 1
    inputs /= scale
    first = np.append(True, owner[1:] != owner[:-1])
    seen = np.zeros((2, 2))
    np.add.at(seen, (label[~first].astype(int), label[~first].astype(int)), share[~first])

    def gradient(at: np.ndarray) -> np.ndarray:
        weights, change = at[:-4], at[-4:].reshape(2, 2)
        chance, pairs = marginals(np.clip(inputs @ weights, -30, 30), change, owner)
        slope = np.concatenate([inputs.T @ ((chance - label) * share), ((pairs * share[:, None, None]).sum(axis=0) - seen).ravel()])
        return slope + _WEIGHT_DECAY * at

    at = _descend(gradient, np.zeros(inputs.shape[1] + 4))
    field = LineField(at[:-4] / scale, at[-4:].reshape(2, 2))
    odds = _log_odds(field.means(features, n_bytes, owner))

    def calibrate(at: np.ndarray) -> np.ndarray:
        wrong = 1 / (1 + np.exp(-at[0] * odds - at[1])) - good
        return np.array([(wrong * odds).mean(), wrong.mean()]) + _WEIGHT_DECAY * at

    field.slope, field.offset = _descend(calibrate, np.array([1.0, 0.0])).tolist()
    return field


def held_out(doc_id: Column) -> Column:
    """A fifth of the ids, which the field is never fitted on. A null id isn't among them."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, n_docs: int = TRAINING_DOCS) -> LineField:
    """Fit a field on at most ``n_docs`` labelled documents, ``TRAINING_LINES`` lines of each.

    The sample is drawn by a hash of the id, outside ``held_out``; conflicting labels of one
    id count as bad. Only the features of the sample's lines reach the driver.
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    sample = known.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n_docs)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in runs(batch.column(2)):
                features, n_bytes, owner = line_features(texts)
                nth = np.arange(len(owner)) - np.searchsorted(owner, owner)
                keep = nth < TRAINING_LINES
                first = np.searchsorted(owner[keep], np.arange(texts.n + 1)).astype(np.int32)
                flat = pa.array(features[keep].astype(np.float32).ravel())
                lines = pa.ListArray.from_arrays(pa.array(first * _OWN), flat)
                part = batch.slice(at, texts.n)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), lines, pa.ListArray.from_arrays(pa.array(first), pa.array(n_bytes[keep]))],
                    ["doc_id", "quality", "lines", "n_bytes"],
                )

    rows = docs.select(column("doc_id").cast("bigint").alias("doc_id"), column("text").alias("text"))
    # The sample's size is fixed, so that it may go to every task rather than all texts to it.
    texts = rows.join(F.broadcast(sample), "doc_id").select("doc_id", F.col("quality").cast("long").alias("quality"), "text")
    found = texts.mapInArrow(describe, "doc_id long, quality long, lines array<float>, n_bytes array<long>").toArrow()
    found = found.sort_by([("doc_id", "ascending")]).combine_chunks()
    n_lines = found["n_bytes"].combine_chunks()
    owner = np.repeat(np.arange(found.num_rows), n_lines.value_lengths().to_numpy(zero_copy_only=False))
    features = found["lines"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return fitted(features.reshape(-1, _OWN), n_lines.flatten().to_numpy(zero_copy_only=False), owner, found["quality"].to_numpy() > 0)


def scored(docs: DataFrame, field: LineField, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1, higher for better texts) and ``predicted`` (1
    from ``THRESHOLD`` on) for every row, by its text alone. A null text counts as empty."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in runs(batch.column(2)):
                part = batch.slice(at, texts.n)
                score = field.scores(*line_features(texts))
                columns = [part.column(0), part.column(1), pa.array(score), pa.array((score >= THRESHOLD).astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "score", "predicted"])

    own = column(doc_id).cast("bigint")
    rows = docs.select(own.alias("doc_id"), held_out(own).alias("held_out"), column(text).alias("text"))
    return rows.mapInArrow(scan, "doc_id long, held_out boolean, score double, predicted int")
