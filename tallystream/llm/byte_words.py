"""Words of UTF-8 texts as positions in a byte buffer, hashed in whole arrays.

Texts are read straight from Arrow buffers.  A rolling hash over the bytes
gives the 64-bit hash of any stretch of them, such as a word or its first
letters, from two running sums.  A-Z hash like a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from tallystream.llm.shingles import mix

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
_CODES = np.random.Generator(np.random.PCG64(20250117)).integers(1, 2**63, 256, dtype=np.uint64)
_CODES[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]


def byte_set(members: bytes) -> np.ndarray:
    """A table of 256 flags, set for ``members``."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class RollingHash:
    """Hashes of stretches of ``data``."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(len(data), CHUNK_BYTES).bit_length()
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_CODES[data] * _powers(_BASE, size)[:len(data)], out=self.sums[1:])
        self.back = _powers(pow(_BASE, -1, 1 << 64), size)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an Arrow string column and the offsets of its texts; null is empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8), offsets


def stretches(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut adjoining texts into stretches of about a megabyte.

    A cut lies between two texts, or inside a long one after a byte of
    ``breaks``; a stretch is longer only where a text has no such byte.
    """
    at, end = int(offsets[0]), int(offsets[-1])
    while at < end:
        stop = min(at + CHUNK_BYTES, end)
        if stop < end:
            last = int(offsets[np.searchsorted(offsets, stop, "right") - 1])
            text_end = int(offsets[np.searchsorted(offsets, at, "right")])
            if last > at:
                stop = last
            else:
                found = np.flatnonzero(breaks[data[at:stop]])
                while not len(found) and stop < text_end:
                    found = np.flatnonzero(breaks[data[stop:stop + CHUNK_BYTES]])[:1] + (stop - at)
                    stop += CHUNK_BYTES
                stop = min(at + int(found[-1]) + 1 if len(found) else stop, text_end)
        yield at, stop
        at = stop


def find_words(data: np.ndarray, separators: np.ndarray, joints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs without separators; none goes on past a joint."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~separators[data]
    starts = inside[1:] & ~inside[:-1]
    ends = inside[:-1] & ~inside[1:]
    joints = joints[(joints > 0) & (joints < len(data))]
    joints = joints[inside[joints] & inside[joints + 1]]
    starts[joints] = ends[joints] = True
    return np.flatnonzero(starts), np.flatnonzero(ends)
