"""Distinct word shingles of whole texts as 64-bit hashes, computed in numpy.

Words are maximal runs of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return, with A-Z lower-cased.  A text's set holds
the hash of every distinct run of ``width`` words; a text with fewer words
has one shingle, the whole sequence, and a null text or one without words has
none.

Texts are read straight from Arrow buffers and hashed about a megabyte at a
time, so the working memory depends on the longest text, not on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BYTE_CODES = np.random.Generator(np.random.PCG64(20240229)).integers(
    1, 2**63, 256, dtype=np.uint64)
_BYTE_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _multipliers(n: int) -> np.ndarray:
    """An odd multiplier for each of ``n`` positions."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * _STEP) | np.uint64(1)


_POSITIONS = _multipliers(256)


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of several adjoining texts, and the words of each text."""
    inside = ~_SPACES[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    joints = offsets[1:-1][offsets[1:-1] < len(data)]
    begins[joints] = inside[joints]  # a word never runs on into the next text
    at = np.flatnonzero(begins)
    per_text = np.diff(np.searchsorted(at, offsets))
    if not len(at):
        return np.empty(0, dtype=np.uint64), per_text
    kept = np.cumsum(inside, dtype=np.int64)
    first = kept[at] - 1
    lengths = np.diff(first, append=kept[-1])
    longest = int(lengths.max())
    codes = _POSITIONS if longest <= len(_POSITIONS) else _multipliers(longest)
    position = np.arange(kept[-1]) - np.repeat(first, lengths)
    values = _BYTE_CODES[data[inside]] * codes[position]
    return mix(np.add.reduceat(values, first) + lengths.astype(np.uint64) * _STEP), per_text


def _distinct_shingles(words: np.ndarray, width: int) -> np.ndarray:
    if not len(words):
        return words
    width = min(width, len(words))
    count = len(words) - width + 1
    total = np.full(count, np.uint64(width))
    for i in range(width):
        total += words[i:i + count] * _POSITIONS[i]
    total = np.sort(mix(total))
    return total[np.append(True, total[1:] != total[:-1])]


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of an Arrow string column."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[
        column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, "right")) - 1
        end = min(max(end, start + 1), len(column))
        words, per_text = _word_hashes(data[offsets[start]:offsets[end]],
                                       offsets[start:end + 1] - offsets[start])
        stops = np.cumsum(per_text)
        for stop, n in zip(stops.tolist(), per_text.tolist()):
            yield _distinct_shingles(words[stop - n:stop], width)
        start = end
