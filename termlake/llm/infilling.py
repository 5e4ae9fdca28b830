"""Documents rearranged so that a model learns to fill in a missing middle.

Two cuts, drawn from a document's id, part it into prefix, middle and suffix. The middle is
moved to the end, behind marks that say which part follows:

    psm: <P>prefix<S>suffix<M>middle
    spm: <S>suffix<P>prefix<M>middle

Some documents stay plain, among them all that contain a mark. Texts are kept as compressed
frames: only the frames that are cut are decompressed, all others move as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame

from termlake.llm.frames import FramedText, decompress, framed, joined
from termlake.llm.tables import stored

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
#: Of 100 documents, so many are rearranged, and so many of those with the suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20
_ARRANGED = "doc_id long, n long, form string, prefix_chars long, middle_chars long, frames array<binary>"


def draws(doc_id: int | None, seed: int = 1) -> list[int]:
    """Four numbers below 2**32 that depend on the document's id alone; null is ``null``."""
    digest = sha256(f"{seed}:{'null' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[at : at + 8], 16) for at in range(0, 32, 8)]


def rearranged(texts: DataFrame, seed: int = 1) -> DataFrame:
    """The rows of ``frames.framed`` with their middle moved to the end.

    Returns ``doc_id``, ``n`` (units of the text), ``form`` (``psm``, ``spm`` or ``plain``),
    ``prefix_chars`` and ``middle_chars`` (null if plain) and ``frames``, which together hold
    the new text. Another ``seed`` cuts the same documents elsewhere. Rows that share an id
    are cut at the same draws. An empty text stays plain.
    """

    def one(row: dict) -> tuple:
        n = row["n_units"]
        first, second, whether, which = draws(row["doc_id"], seed)
        if not n or row["marked"] or whether % 100 >= REARRANGED:
            return row["doc_id"], n, "plain", None, None, [f["data"] for f in row["frames"]]
        text, form = FramedText(row["frames"], n, row["n_chars"]), "spm" if which % 100 < SUFFIX_FIRST else "psm"
        (start, before), (end, through) = (text.place(at) for at in sorted((first % (n + 1), second % (n + 1))))
        parts = {PREFIX: ((0, 0), start), MIDDLE: (start, end), SUFFIX: (end, text.place(n)[0])}
        moved = (p for mark in ORDERS[form] for p in [(False, mark.encode()), *text.part(*parts[mark])])
        return row["doc_id"], n, form, before, through - before, joined(moved)

    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.binary())]
    return _row_by_row(texts, one, _ARRANGED, kinds)


def as_text(arranged: DataFrame) -> DataFrame:
    """The rows of ``rearranged`` with ``text`` in place of the frames."""
    schema = _ARRANGED.replace("frames array<binary>", "text string")

    def one(row: dict) -> tuple:
        *others, frames = row.values()
        return *others, b"".join(map(decompress, frames)).decode()

    return _row_by_row(arranged, one, schema, [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()])


class _Written:
    """A rearranged text, read frame by frame."""

    def __init__(self, frames: list[bytes], form: str):
        self._frames, self._bounds, self._last = frames, [0], b""
        whole, size, tail, found = sha256(), 0, b"", []
        for frame in frames:
            self._last = decompress(frame)
            whole.update(self._last)
            seam = tail + self._last
            found += [(size - len(tail) + at, mark) for mark in ORDERS.get(form, ()) if (at := seam.find(mark.encode())) >= 0]
            size, tail = size + len(self._last), seam[-2:]
            self._bounds.append(size)
        self.digest = whole.hexdigest()
        found.sort()
        ends = [at for at, _ in found[1:]] + [size]
        self._parts = {mark: (at + len(mark), end) for (at, mark), end in zip(found, ends)}

    def restored_digest(self) -> str:
        """The digest of the text as it was before."""
        if not self._parts:
            return self.digest
        whole = sha256()
        for mark in (PREFIX, MIDDLE, SUFFIX):
            start, end = self._parts[mark]
            for frame, at, to in zip(self._frames, self._bounds, self._bounds[1:]):
                if at < end and to > start:
                    text = self._last if len(self._frames) == 1 else decompress(frame)
                    whole.update(text[max(0, start - at) : end - at])
        return whole.hexdigest()


def read_back(arranged: DataFrame) -> DataFrame:
    """The rows of ``rearranged`` with two digests in place of the frames: ``output_sha256`` of
    the new text, and ``restored_sha256`` of the source as rebuilt from that text alone."""
    schema = _ARRANGED.replace("frames array<binary>", "output_sha256 string, restored_sha256 string")

    def one(row: dict) -> tuple:
        *others, frames = row.values()
        text = _Written(frames, row["form"])
        return *others, text.digest, text.restored_digest()

    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
    return _row_by_row(arranged, one, schema, kinds)


def infilling_report(docs: DataFrame) -> DataFrame:
    """How every document is rearranged, with digests of the result and of its source rebuilt."""
    return read_back(rearranged(stored(framed(docs, MARKS), "text-frames")))


def _row_by_row(rows: DataFrame, one, schema: str, kinds: list[pa.DataType]) -> DataFrame:
    names = [f.split()[0] for f in schema.split(", ")]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                made = [one(row) for row in batch.slice(at, 256).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*made), kinds)], names)

    return rows.mapInArrow(scan, schema)
