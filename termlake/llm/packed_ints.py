"""Token ids in patched frame-of-reference blocks.

Each block of 256 ids stores its smallest id and the distances from it, in as many bits as
nine tenths of them need; the few that need more follow in a list of exceptions. A leading
index of block starts lets a reader open any range of ids without unpacking what is before.

Layout, all little-endian: ``uint64`` number of ids, ``uint32`` number of blocks, ``uint64``
start of each block and the end of the last, then the blocks. A block is ``uint32`` minimum,
``uint8`` width, ``uint8`` number of exceptions, the packed distances (32 bytes for each bit
of width), ``uint8`` position and then ``uint32`` distance of each exception.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
#: This share of a block's distances fits the packed width; the rest are exceptions.
COVERED = 0.9
_HEAD = 12


def _widths(distances: np.ndarray) -> np.ndarray:
    """Bits that each value needs."""
    return np.frexp(distances.astype(np.float64))[1].astype(np.uint8)


def _bytes_at(first: np.ndarray, n: int) -> np.ndarray:
    return first[:, None] + np.arange(n)


def pack(ids: np.ndarray) -> bytes:
    """Any number of ids below 2**32."""
    n, blocks = len(ids), -(-len(ids) // BLOCK)
    values = np.zeros(blocks * BLOCK, np.uint32)
    values[:n] = ids
    values[n:] = ids[-1] if n else 0
    values = values.reshape(blocks, BLOCK)
    least = values.min(axis=1, initial=2**32 - 1)
    values -= least[:, None]
    bits = _widths(values)
    width = np.partition(bits, int(COVERED * BLOCK) - 1, axis=1)[:, int(COVERED * BLOCK) - 1]
    block, place = np.nonzero(bits > width[:, None])
    n_out = np.bincount(block, minlength=blocks)

    size = 6 + 32 * width.astype(np.int64) + 5 * n_out
    start = np.concatenate([[0], np.cumsum(size)]) + _HEAD + 8 * (blocks + 1)
    out = np.zeros(start[-1], np.uint8)
    out[:8] = np.array([n], "<u8").view(np.uint8)
    out[8:_HEAD] = np.array([blocks], "<u4").view(np.uint8)
    out[_HEAD : start[0]] = start.astype("<u8").view(np.uint8)
    first = start[:-1]
    out[_bytes_at(first, 4)] = least.astype("<u4").view(np.uint8).reshape(-1, 4)
    out[first + 4], out[first + 5] = width, n_out
    for w in np.unique(width[width > 0]).tolist():
        own = np.flatnonzero(width == w)
        planes = np.unpackbits(values[own].astype("<u4").view(np.uint8).reshape(-1, BLOCK, 4), axis=2, bitorder="little")
        packed = np.packbits(planes[:, :, :w].reshape(len(own), -1), axis=1, bitorder="little")
        out[_bytes_at(first[own] + 6, 32 * w)] = packed
    nth = np.arange(len(block)) - np.repeat(np.cumsum(n_out) - n_out, n_out)
    lists = first[block] + 6 + 32 * width[block].astype(np.int64)
    out[lists + nth] = place
    far = values[block, place].astype("<u4").view(np.uint8).reshape(-1, 4)
    out[_bytes_at(lists + n_out[block] + 4 * nth, 4)] = far
    return out.tobytes()


def unpack(packed: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` up to ``stop``; only the blocks that hold them are read."""
    data = np.frombuffer(packed, np.uint8)
    n, blocks = int(data[:8].view("<u8")[0]), int(data[8:_HEAD].view("<u4")[0])
    stop = n if stop is None else min(stop, n)
    if start >= stop:
        return np.zeros(0, np.uint32)
    index = np.frombuffer(packed, "<u8", blocks + 1, _HEAD).astype(np.int64)
    lo, hi = start // BLOCK, -(-stop // BLOCK)
    first = index[lo:hi]
    least = data[_bytes_at(first, 4)].view("<u4")
    width, n_out = data[first + 4].astype(np.int64), data[first + 5].astype(np.int64)
    values = np.zeros((hi - lo, BLOCK), np.uint32)
    for w in np.unique(width[width > 0]).tolist():
        own = np.flatnonzero(width == w)
        planes = np.zeros((len(own), BLOCK, 32), np.uint8)
        planes[:, :, :w] = np.unpackbits(data[_bytes_at(first[own] + 6, 32 * w)], axis=1, bitorder="little").reshape(-1, BLOCK, w)
        values[own] = np.packbits(planes, axis=2, bitorder="little").view("<u4")[:, :, 0]
    block = np.repeat(np.arange(hi - lo), n_out)
    nth = np.arange(len(block)) - np.repeat(np.cumsum(n_out) - n_out, n_out)
    lists = first[block] + 6 + 32 * width[block]
    values[block, data[lists + nth]] = data[_bytes_at(lists + n_out[block] + 4 * nth, 4)].view("<u4")[:, 0]
    values += least
    return values.reshape(-1)[start - lo * BLOCK : stop - lo * BLOCK]
