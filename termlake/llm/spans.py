"""Words, lines and their hashes for a whole Arrow column of texts at once.

Python objects per word would cost more than the work itself, so texts are handled as one
byte array with the bounds of each text. A prefix sum over the bytes gives the hash of any
span in constant time, and a second one over the word hashes gives any run of words.

A word is a run of characters other than ASCII white space (``[^\\x20\\x09-\\x0D]+``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Spans are hashed as polynomials modulo a prime, at two points to make collisions rare. Modulo
# a power of two, some texts (Thue-Morse words) would collide at any point.
_PRIME = 2**31 - 1
_POINTS = (0x3C6EF372, 0x1F83D9AB)
_BLOCK = 1 << 15
_powers = {step: np.ones(1, np.uint32) for point in _POINTS for step in (point, pow(point, -1, _PRIME))}

#: Texts are worked on in runs of about this many bytes, to keep temporary arrays small.
RUN_BYTES = 2_000_000


def mix(h: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values, after which equal sums mean equal parts."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _power(step: int, n: int) -> np.ndarray:
    """The powers 0 to ``n - 1`` of ``step``, modulo the prime."""
    while len(_powers[step]) < n:
        held = _powers[step].astype(np.uint64)
        ahead = held * np.uint64(pow(step, len(held), _PRIME)) % np.uint64(_PRIME)
        _powers[step] = np.concatenate([held, ahead]).astype(np.uint32)
    return _powers[step][:n]


class SpanHash:
    """Hashes of spans ``[start, end)`` of one sequence of 64-bit values.

    Equal spans have equal hashes wherever they lie; different ones differ but for a chance of
    about their squared length in 2**62.
    """

    def __init__(self, values: np.ndarray):
        n = len(values)
        self._points = [(np.zeros(n + 1, np.uint64), _power(pow(point, -1, _PRIME), n + 1)) for point in _POINTS]
        powers, prime, shift = [_power(point, n) for point in _POINTS], np.uint64(_PRIME), np.uint64(31)
        for at in range(0, n, _BLOCK):  # blocks that stay in the processor's cache
            half = values[at : at + _BLOCK]
            for (sums, _), power in zip(self._points, powers):
                terms = (half & prime) * power[at : at + _BLOCK]
                part = sums[at + 1 : at + 1 + _BLOCK]
                # Each term is below 2**32 now, so that sums can't overflow.
                np.cumsum((terms & prime) + (terms >> shift), out=part)
                part += sums[at]
                half = half >> np.uint64(33)

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        low, high = (
            (sums[end] - sums[start]) % np.uint64(_PRIME) * back[start] % np.uint64(_PRIME) for sums, back in self._points
        )
        return mix(low | high << np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True


def column_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The texts of a column end to end, and where each begins and ends; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):  # of no or of several chunks
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    n = len(column)
    if not n:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + n + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


class Texts:
    """A run of texts: ``data`` holds their bytes, text i lies in ``bounds[i:i + 2]``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.data, self.bounds, self.n = data, bounds, len(bounds) - 1
        inside = ~_WHITE[data]
        apart = np.ones(len(data) + 1, bool)  # whether a word can't reach over this point
        apart[1:-1] = ~inside[:-1]
        apart[bounds] = True
        self.starts = np.flatnonzero(inside & apart[:-1])
        apart[:-1] |= ~inside
        self.ends = np.flatnonzero(inside & apart[1:]) + 1
        self.inside = inside
        self.first = np.searchsorted(self.starts, bounds)  # each text's first word

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def word_text(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(self.n), self.n_words)

    def span_hash(self) -> SpanHash:
        return SpanHash(_BYTE[self.data])

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        r"""Start, end and text number of each ``\n``-separated line; an empty text has one."""
        breaks = np.flatnonzero(self.data == 10)
        text = np.searchsorted(self.bounds, breaks, side="right") - 1
        starts = np.concatenate([self.bounds[:-1], breaks + 1])
        ends = np.concatenate([breaks, self.bounds[1:]])
        owner = np.concatenate([np.arange(self.n), text])
        # Within a text, both starts and ends ascend; sorting by text pairs them up.
        by_start = np.lexsort((starts, owner))
        by_end = np.lexsort((ends, np.concatenate([text, np.arange(self.n)])))
        return starts[by_start], ends[by_end], owner[by_start]

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        sums = np.concatenate([[0], np.cumsum(flags)])
        return sums[self.bounds[1:]] - sums[self.bounds[:-1]]


def byte_runs(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The column as runs of whole texts: the number of the first, their bytes and bounds."""
    data, bounds = column_bytes(column)
    at = 0
    while at < len(bounds) - 1:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + RUN_BYTES, side="right")) - 1)
        yield at, data[bounds[at] : bounds[to]], bounds[at : to + 1] - bounds[at]
        at = to


def runs(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, Texts]]:
    """The column as runs of whole texts, each with the number of its first text."""
    for at, data, bounds in byte_runs(column):
        yield at, Texts(data, bounds)


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more, and which equal an earlier one."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, later
