"""Texts as seekable compressed frames.

A text is kept as a list of independent Zstandard frames. Each frame knows how many units (a
run of ASCII letters, or any other single character) and how many characters come before it,
so a place in a long text is reached by decompressing one frame.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from termlake.llm.spans import byte_runs
from termlake.llm.tables import column

#: A frame is closed before the first unit that starts after this many bytes.
FRAME_BYTES = 1 << 16
_FRAME = pa.struct([("units", pa.int64()), ("chars", pa.int64()), ("data", pa.binary())])
_FRAMED = "doc_id long, n_units long, n_chars long, marked boolean, frames array<struct<units: long, chars: long, data: binary>>"

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


@cache
def _tools() -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    return zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()


def compress(text: bytes) -> bytes:
    return _tools()[0].compress(text)


def decompress(frame: bytes) -> bytes:
    return _tools()[1].decompress(frame)


def characters(data: np.ndarray) -> np.ndarray:
    """Whether a character begins at each byte of UTF-8 text."""
    return (data & 0xC0) != 0x80


def units(data: np.ndarray) -> np.ndarray:
    """Whether a unit begins at each byte of UTF-8 text."""
    letter, starts = _LETTER[data], characters(data)
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return starts


def framed(docs: DataFrame, marks: Iterable[str] = (), doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_units``, ``n_chars``, ``marked`` and ``frames`` of every row.

    ``marked`` says whether the text contains one of ``marks``. A null or empty text has no frames.
    """
    searched = [m.encode() for m in marks]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, bounds in byte_runs(batch.column(1)):
                n = len(bounds) - 1
                begins = units(data)
                begins[bounds[:-1][np.diff(bounds) > 0]] = True
                units_before, chars_before = (np.concatenate([[0], np.cumsum(b)]) for b in (begins, characters(data)))
                cuts = [bounds]
                for i in np.flatnonzero(np.diff(bounds) > FRAME_BYTES).tolist():
                    inner = np.flatnonzero(begins[bounds[i] : bounds[i + 1]])
                    due = np.searchsorted(inner, np.arange(FRAME_BYTES, bounds[i + 1] - bounds[i], FRAME_BYTES))
                    cuts.append(bounds[i] + inner[due[due < len(inner)]])
                cut = np.unique(np.concatenate(cuts))
                start, end, held = cut[:-1], cut[1:], data.tobytes()
                first = np.searchsorted(start, bounds)  # each text's first frame
                opens = np.repeat(bounds[:-1], np.diff(first))
                frames = pa.StructArray.from_arrays(
                    [
                        pa.array(units_before[start] - units_before[opens]),
                        pa.array(chars_before[start] - chars_before[opens]),
                        pa.array([compress(held[a:b]) for a, b in zip(start.tolist(), end.tolist())], pa.binary()),
                    ],
                    fields=list(_FRAME),
                )
                found = np.zeros(n, bool)
                if any(m in held for m in searched):
                    spans = zip(bounds[:-1].tolist(), bounds[1:].tolist())
                    found[:] = [any(held.find(m, a, b) >= 0 for m in searched) for a, b in spans]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(at, n),
                        pa.array(np.diff(units_before[bounds])),
                        pa.array(np.diff(chars_before[bounds])),
                        pa.array(found),
                        pa.ListArray.from_arrays(pa.array(first, pa.int32()), frames),
                    ],
                    ["doc_id", "n_units", "n_chars", "marked", "frames"],
                )

    return docs.select(column(doc_id).cast("bigint").alias("doc_id"), column(text).alias("text")).mapInArrow(scan, _FRAMED)


class FramedText:
    """One text of ``framed``, of which only the frames asked for are decompressed."""

    def __init__(self, frames: list[dict], n_units: int, n_chars: int):
        self._data = [f["data"] for f in frames]
        self._units = [f["units"] for f in frames]
        self._chars = [f["chars"] for f in frames]
        self._ends = n_units, n_chars
        self._last: tuple[int, bytes] = (-1, b"")

    def _text(self, frame: int) -> bytes:
        if self._last[0] != frame:
            self._last = frame, decompress(self._data[frame])
        return self._last[1]

    def place(self, unit: int) -> tuple[tuple[int, int], int]:
        """Where a unit begins, as frame and byte, and how many characters come before it."""
        if unit == self._ends[0]:
            return (len(self._data), 0), self._ends[1]
        frame = bisect_right(self._units, unit) - 1
        chars = self._chars[frame]
        if unit == self._units[frame]:
            return (frame, 0), chars
        data = np.frombuffer(self._text(frame), np.uint8)
        at = int(np.flatnonzero(units(data))[unit - self._units[frame]])
        return (frame, at), chars + int(np.count_nonzero(characters(data[:at])))

    def part(self, start: tuple[int, int], end: tuple[int, int]) -> Iterator[tuple[bool, bytes]]:
        """The text between two places: whole frames as they are (true), cut ones as text."""
        (frame, a), (last, b) = start, end
        if frame == last:
            if b > a:
                yield False, self._text(frame)[a:b]
            return
        if a:
            yield False, self._text(frame)[a:]
            frame += 1
        for whole in range(frame, last):
            yield True, self._data[whole]
        if b:
            yield False, self._text(last)[:b]


def joined(parts: Iterable[tuple[bool, bytes]]) -> list[bytes]:
    """Frames for parts of text as ``FramedText.part`` gives them; whole ones aren't touched."""
    frames: list[bytes] = []
    loose: list[bytes] = []
    for whole, data in parts:
        if whole and loose:
            frames.append(compress(b"".join(loose)))
            loose = []
        (frames if whole else loose).append(data)
    return frames + [compress(b"".join(loose))] if loose else frames
