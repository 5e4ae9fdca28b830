"""Long passages that repeat across documents, removed word by word.

1. Seed: of the short word runs inside any 13 consecutive words, the one with the least hash
   is an anchor, so two documents that share 13 words share an anchor there. Anchors are
   brought together by hash; those of one document alone are dropped.
2. Extend: around each anchor left, the match can begin up to eight words before it. Every
   such window of 13 words is looked up among those of the other documents, so matches reach
   as far as the texts agree, both ways.
3. Windows that an earlier document has as well cover the maximal repeats; their words go.

Rows are dealt out by hash and document together. However many documents share a passage, no
task needs to hold them, nor does any pair of documents become a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlake.llm.places import NO_ID, with_keys, with_places
from termlake.llm.spans import SpanHash, Texts, runs
from termlake.llm.tables import column, stored

#: Shortest repeat that is removed, and length of an anchor, in words.
WINDOW, ANCHOR = 13, 5

_ROWS = "key long, doc long, at long"


def _windows(texts: Texts) -> tuple[SpanHash, np.ndarray]:
    """The hash of any run of words, and the first word of each window within one text."""
    words, text = SpanHash(texts.span_hash()(texts.starts, texts.ends)), texts.word_text
    at = np.arange(max(0, len(text) - WINDOW + 1))
    return words, at[text[at] == text[at + WINDOW - 1]]


def anchors(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of the anchor of every window, each once."""
    words, window = _windows(texts)
    if not len(window):
        return np.zeros(0, np.uint64), window
    starts = np.arange(len(texts.starts) - ANCHOR + 1)
    inner = np.lib.stride_tricks.sliding_window_view(words(starts, starts + ANCHOR), WINDOW - ANCHOR + 1)
    at = np.unique(window + inner[window].argmin(axis=1))
    return words(at, at + ANCHOR), at


def _places(texts: Texts, at: np.ndarray, doc: np.ndarray, check: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document and place of words given by their number in the whole run."""
    own = np.searchsorted(texts.first, at, side="right") - 1
    return doc[own], check[own] + at - texts.first[own]


def _batch(schema: str, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [f.split()[0] for f in schema.split(", ")])


def _together(rows: DataFrame) -> DataFrame:
    """Rows in the order of key and document; a key with very many rows spans partitions."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionByRange(parts, "key", "doc").sortWithinPartitions("key", "doc")


def _shared_anchors(numbered: DataFrame) -> DataFrame:
    """``doc, at`` of the anchors that several documents have, and a few others: an anchor at
    the edge of a batch is taken as shared rather than looked up in the next."""

    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, check = (batch.column(i).to_numpy() for i in (0, 1))
            for first, texts in runs(batch.column(2)):
                keys, at = anchors(texts)
                yield _batch(_ROWS, keys.view(np.int64), *_places(texts, at, doc[first:], check[first:]))

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            key, doc, at = (c.to_numpy() for c in batch.columns)
            first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            last = np.append(first[1:], len(key)) - 1
            several = doc[first] != doc[last]
            several[[0, -1]] = True
            keep = np.repeat(several, last - first + 1)
            yield _batch("doc long, at long", doc[keep], at[keep])

    return _together(numbered.mapInArrow(seeds, _ROWS)).mapInArrow(shared, "doc long, at long")


def _words_at(lists: pa.Array, texts: Texts, first: int) -> np.ndarray:
    """The numbers, in the whole run, of the words that each text's list names."""
    own = lists.slice(first, texts.n)
    return own.flatten().to_numpy().astype(np.int64) + np.repeat(texts.first[:-1], own.value_lengths().fill_null(0).to_numpy())


def _repeated_windows(anchored: DataFrame) -> DataFrame:
    """``doc, at`` of each window around an anchor that a document with a smaller id has."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, check = (batch.column(i).to_numpy() for i in (0, 1))
            for first, texts in runs(batch.column(2)):
                words, window = _windows(texts)
                seeded = np.zeros(len(texts.starts) + 1, np.int64)
                seeded[_words_at(batch.column(3), texts, first) + 1] = 1
                seeded = np.cumsum(seeded)
                at = window[seeded[window + WINDOW - ANCHOR + 1] > seeded[window]]
                yield _batch(_ROWS, words(at, at + WINDOW).view(np.int64), *_places(texts, at, doc[first:], check[first:]))

    found = "doc long, at long, key long, known boolean"

    def later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whether the first document of a key is the smallest isn't known at a partition's
        start, since the key may begin in the one before; such rows are handed on (``known``
        is false), with each partition's last key and its smallest document (null)."""
        opening, key_before, least_before = None, None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            key, doc, at = (c.to_numpy() for c in batch.columns)
            first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            least = doc[first]
            if key[0] == key_before:
                least[0] = least_before
            opening = key[0] if opening is None else opening
            gone = doc > np.repeat(least, np.diff(np.append(first, len(key))))
            out = gone | (key == opening)
            gone = gone[out]
            key_if_open = pa.array(key[out], mask=gone)
            yield pa.RecordBatch.from_arrays([pa.array(doc[out]), pa.array(at[out]), key_if_open, pa.array(gone)], ["doc", "at", "key", "known"])
            key_before, least_before = key[-1], least[-1]
        if opening is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array([least_before], pa.int64()), pa.array([0], pa.int64()), pa.array([key_before], pa.int64()), pa.array([None], pa.bool_())],
                ["doc", "at", "key", "known"],
            )

    seen = stored(_together(anchored.mapInArrow(windows, _ROWS)).mapInArrow(later, found), "repeated-windows")
    # At most one key of each partition, in one document, is open, and one row closes each.
    ends = seen.where("known is null").groupBy("key").agg(F.min("doc").alias("least"))
    opened = seen.where("not known").join(ends, "key").where("least < doc")
    return seen.where("known").select("doc", "at").union(opened.select("doc", "at"))


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without the passages of 13 words or more that an earlier one has.

    Returns one row per row: ``doc_id``, ``n_words``, ``n_removed``, ``kept`` (the words left,
    joined by one space). "Earlier" means a smaller ``doc_id``; a null id comes last, and rows
    with the same id don't affect each other. Repeats within one document stay. Texts that are
    null, empty or shorter than 13 words are kept whole.
    """
    return _kept(docs, doc_id, text, "kept string", lambda kept: kept.decode("utf-8"))


def repeats_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """As ``without_repeats``, with ``kept_sha256`` in place of the text."""
    return _kept(docs, doc_id, text, "kept_sha256 string", lambda kept: sha256(kept).hexdigest())


def _kept(docs: DataFrame, doc_id: str, text: str, field: str, made) -> DataFrame:
    numbered = with_keys(docs, doc_id, text).select("doc", "check", column(text).alias("text"))
    anchored = with_places(numbered, stored(_shared_anchors(numbered), "shared-anchors")).where("at is not null")
    repeated = with_places(numbered, _repeated_windows(anchored))
    schema = f"doc_id long, n_words long, n_removed long, {field}"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = batch.column(0).to_numpy()
            for first, texts in runs(batch.column(2)):
                edges = np.zeros(len(texts.starts) + 1, np.int64)
                at = _words_at(batch.column(3), texts, first)
                np.add.at(edges, at, 1)
                np.add.at(edges, at + WINDOW, -1)
                kept = np.cumsum(edges)[:-1] == 0
                before = np.concatenate([[0], np.cumsum(kept)])[texts.first]
                held, spans = texts.data.tobytes(), list(zip(texts.starts[kept].tolist(), texts.ends[kept].tolist()))
                values = [made(b" ".join([held[a:b] for a, b in spans[i:j]])) for i, j in zip(before[:-1].tolist(), before[1:].tolist())]
                ids = doc[first : first + texts.n]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, mask=ids == NO_ID), pa.array(texts.n_words), pa.array(texts.n_words - np.diff(before)), pa.array(values, pa.string())],
                    ["doc_id", "n_words", "n_removed", field.split()[0]],
                )

    return repeated.select("doc", "check", "text", "at").mapInArrow(cut, schema)
