"""Byte-pair encoding of many words at once, and decoding.

The symbols of all words lie in one flat array. In each round every adjacent pair is looked
up by binary search among the sorted merge keys, and each word merges its lowest-ranked pair
wherever it occurs. Words with nothing left to merge leave the array, so late rounds are small.

Long words are first cut where two bytes meet that stand side by side in no token: no merge can
reach over such a point, and the parts merge at the same time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from termlake.llm.pieces import PieceEncoder, gather
from termlake.llm.spans import runs
from termlake.llm.tables import column
from termlake.llm.vocabulary import Vocabulary

# How these vocabularies split texts. White space is spelt out: \s differs between libraries.
_S = r"\x09-\x0D\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
WORDS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_S}\p{{L}}\p{{N}}]+|[{_S}]+(?![^{_S}])|[{_S}]+"
)
_NONE = np.iinfo(np.int64).max


class BytePairs:
    """The merges of a vocabulary as sorted pair keys, with what each makes and its rank."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        ids = vocabulary.ids
        self._byte = np.zeros(256, np.int64)
        for letter, byte in vocabulary.letters.items():
            self._byte[byte] = ids[letter]
        keys = np.array([(ids[a] << 32) | ids[b] for a, b in vocabulary.merges], np.int64)
        made = np.array([ids[a + b] for a, b in vocabulary.merges], np.int64)
        self._rank = np.argsort(keys, kind="stable")
        self._keys, self._made = keys[self._rank], made[self._rank]
        self._made_by_rank = made
        self._bytes = np.frombuffer(b"".join(vocabulary.tokens), np.uint8)
        self._first = np.cumsum(vocabulary.size) - vocabulary.size
        inner = np.ones(len(self._bytes), bool)
        inner[self._first[vocabulary.size > 0]] = False
        self._met = np.zeros((256, 256), bool)  # bytes that follow each other in a token
        self._met[self._bytes[:-1][inner[1:]], self._bytes[1:][inner[1:]]] = True

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words end to end, and how many each word has."""
        size = np.array([len(w) for w in words], np.int64)
        data = np.frombuffer(b"".join(words), np.uint8)
        symbols, whole = self._byte[data], np.repeat(np.arange(len(words)), size)
        cut = (whole[1:] != whole[:-1]) | ~self._met[data[:-1], data[1:]]
        word = np.concatenate([[0], np.cumsum(cut)])[: len(data)]  # from here on, a part of one
        whole = whole[np.append(True, cut)[: len(data)]]
        done_symbols, done_word = [], []
        while len(symbols):
            key = (symbols[:-1] << 32) | symbols[1:]
            place = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            known = (self._keys[place] == key) & (word[:-1] == word[1:])
            rank = np.append(np.where(known, self._rank[place], _NONE), _NONE)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            length = np.diff(np.append(first, len(word)))
            least = np.repeat(np.minimum.reduceat(rank, first), length)
            ready = least == _NONE
            if ready.any():
                done_symbols.append(symbols[ready])
                done_word.append(word[ready])
            at = np.flatnonzero((rank == least) & ~ready)
            # Of pairs that overlap, as in a run of one symbol, every second one merges.
            run = np.maximum.accumulate(np.where(np.append(True, np.diff(at) > 1), np.arange(len(at)), 0)) if len(at) else at
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            symbols[at] = self._made_by_rank[rank[at]]
            stays = ~ready
            stays[at + 1] = False
            symbols, word = symbols[stays], word[stays]
        if not done_symbols:
            return np.zeros(0, np.int64), np.zeros(len(words), np.int64)
        word = np.concatenate(done_word)
        order = np.argsort(word, kind="stable")
        return np.concatenate(done_symbols)[order], np.bincount(whole[word], minlength=len(words))

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode_words``, for pieces of text, which are split into words first.

        A special token's text becomes its id.
        """
        number: dict[bytes, int] = {}
        order, size = [], np.zeros(len(pieces), np.int64)
        special = self.vocabulary.special
        split = regex.compile("(" + "|".join(regex.escape(s.decode()) for s in special) + ")")
        for i, piece in enumerate(pieces):
            text = piece.decode("utf-8")
            parts = split.split(text) if any(s in piece for s in special) else [text]
            found = [w for k, part in enumerate(parts) for w in ([part] if k % 2 else WORDS.findall(part))]
            size[i] = len(found)
            order += [number.setdefault(w.encode(), len(number)) for w in found]
        words = list(number)
        ids, lengths = self.encode_words([b"" if w in special else w for w in words])
        first = np.cumsum(lengths) - lengths
        for w in special.keys() & number.keys():
            first[number[w]], lengths[number[w]] = len(ids), 1
            ids = np.append(ids, special[w])
        order = np.array(order, np.int64)
        ends = np.concatenate([[0], np.cumsum(lengths[order])])
        pieces_end = np.concatenate([[0], np.cumsum(size)])
        return gather(ids, first[order], lengths[order]), np.diff(ends[pieces_end])

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The UTF-8 bytes that the ids stand for."""
        return gather(self._bytes, self._first[ids], self.vocabulary.size[ids])


@lru_cache(maxsize=2)
def _tools(path: str) -> tuple[BytePairs, PieceEncoder]:
    pairs = BytePairs(Vocabulary(path))
    return pairs, PieceEncoder(pairs.encode_pieces)


def encoded(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every row, by the vocabulary file at ``path``.

    A null or empty text has no ids. Rows may repeat; each is encoded.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tools(path)[1]
        for batch in batches:
            for at, texts in runs(batch.column(1)):
                ids, bounds = encoder(texts)
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, texts.n), lists], ["doc_id", "ids"])

    return _given(docs, doc_id, text).mapInArrow(scan, "doc_id long, ids array<int>")


def round_trip(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """What encoding and decoding give for every row: ``doc_id``, ``n_tokens``,
    ``ids_sha256`` (ids as little-endian 32-bit integers), ``decoded_sha256`` and ``exact``,
    whether the decoded text equals the source. A null text counts as empty."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, encoder = _tools(path)
        for batch in batches:
            for at, texts in runs(batch.column(1)):
                ids, bounds = encoder(texts)
                decoded, raw = pairs.decode(ids), ids.astype("<u4").view(np.uint8)
                ends = np.concatenate([[0], np.cumsum(pairs.vocabulary.size[ids])])[bounds]
                rows = [
                    (b - a, sha256(raw[4 * a : 4 * b]).hexdigest(), sha256(decoded[c:d]).hexdigest(), np.array_equal(decoded[c:d], texts.data[e:f]))
                    for a, b, c, d, e, f in zip(*[x.tolist() for v in (bounds, ends, texts.bounds) for x in (v[:-1], v[1:])])
                ]
                columns = [pa.array(c) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, texts.n), *columns], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "exact"]
                )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, exact boolean"
    return _given(docs, doc_id, text).mapInArrow(scan, schema)


def _given(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(column(doc_id).cast("bigint").alias("doc_id"), column(text).alias("text"))
