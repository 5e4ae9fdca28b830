"""Whole texts encoded piece by piece, each distinct piece once.

Byte-level tokenizers first split a text into words and runs of punctuation or white space,
and most of these recur all the time. Texts are therefore cut at points where the split
always has a boundary, whatever stands around, and only pieces not met before are given to
the encoder. Pieces are told apart by a 64-bit hash of their bytes.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from termlake.llm.spans import Texts, runs

#: Forget the known pieces when there are more than this, to bound a worker's memory.
KNOWN_PIECES = 1_000_000

_GRAPHIC = np.zeros(256, bool)  # ASCII characters that leave a mark
_GRAPHIC[0x21:0x7F] = True
_VISIBLE = _GRAPHIC.copy()  # bytes that can begin a character, but no white space
_VISIBLE[0xC3:0xE1] = _VISIBLE[0xE4:0xF5] = True
_ALNUM = np.zeros(256, bool)
_ALNUM[[c for c in range(128) if chr(c).isalnum()]] = True
_STOP = np.zeros(256, bool)
_STOP[list(b".,;:!?")] = True


def cuts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where pieces begin, and the end of the last one.

    Cuts lie before a single space that a visible character follows, between a letter or
    digit and a stop, and around a line break between visible characters.
    """
    n = len(data)
    if not n:
        return np.zeros(1, np.int64)
    cut = np.zeros(n + 1, bool)
    spaced = (data[:-1] == 0x20) & _VISIBLE[data[1:]]
    inner = bounds[(bounds > 0) & (bounds < n)]
    spaced[inner - 1] = False  # the next character belongs to another text
    cut[: n - 1] = spaced
    marked, broken = _GRAPHIC[data[:-1]], data == 10
    cut[1:n] |= (_STOP[data[1:]] & _ALNUM[data[:-1]]) | (broken[1:] & marked)
    cut[2:n] |= marked[:-1] & broken[1:-1] & _VISIBLE[data[2:]]
    cut[bounds] = True
    return np.flatnonzero(cut)


def gather(values: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``values[first[i]:first[i] + size[i]]`` for every i, end to end."""
    ends = np.cumsum(size)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + size, size)]


class PieceEncoder:
    """Encodes texts with ``encode``, which takes pieces and returns all their ids end to end
    and how many each piece has."""

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]):
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(0, np.uint64)
        self._first = self._size = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _learn(self, keys: np.ndarray, pieces: list[bytes]) -> None:
        ids, size = self._encode(pieces)
        at = np.searchsorted(self._keys, keys)
        self._first = np.insert(self._first, at, np.cumsum(size) - size + len(self._ids))
        self._size = np.insert(self._size, at, size)
        self._keys = np.insert(self._keys, at, keys)
        self._ids = np.concatenate([self._ids, ids.astype(np.uint32)])

    def _known(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """For each piece of the texts, its place among the known ones; each text's first piece."""
        at = cuts(texts.data, texts.bounds)
        start, end = at[:-1], at[1:]
        keys, some, which = np.unique(texts.span_hash()(start, end), return_index=True, return_inverse=True)
        if len(self._keys) > KNOWN_PIECES:
            self._forget()
        new = ~np.isin(keys, self._keys, assume_unique=True)
        if new.any():
            held = texts.data.tobytes()
            spans = zip(start[some[new]].tolist(), end[some[new]].tolist())
            self._learn(keys[new], [held[a:b] for a, b in spans])
        return np.searchsorted(self._keys, keys)[which], np.searchsorted(at, texts.bounds)

    def __call__(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the bounds of each text's ids."""
        place, first = self._known(texts)
        size = self._size[place]
        return gather(self._ids, self._first[place], size), np.concatenate([[0], np.cumsum(size)])[first]

    def sizes(self, texts: Texts) -> np.ndarray:
        """How many ids each text has."""
        place, first = self._known(texts)
        return np.diff(np.concatenate([[0], np.cumsum(self._size[place])])[first])

    def each(self, column: pa.Array):
        """The ids of every text of a column, one array each; a null text has none."""
        for _, texts in runs(column):
            ids, bounds = self(texts)
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                yield ids[a:b]
