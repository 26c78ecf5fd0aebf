"""Vectorised words and shingles of Arrow text columns.

A word is a run of bytes other than the ASCII white space ``[\\x20\\x09-\\x0D]``. Words and
sequences of words are represented by 64-bit hashes that depend on their content alone, so
they can be compared across rows, tasks and jobs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

CHUNK = 1 << 18
"""Bytes hashed at a time; the temporary arrays take about 40 bytes for each."""

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of every bit of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_BYTES_LOWER = _BYTES.copy()
_BYTES_LOWER[65:91] = _BYTES[97:123]


@lru_cache(4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def slices(batch: pa.RecordBatch, column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``limit`` bytes of text (or one row)."""
    lengths = np.diff(buffers(batch.column(column))[1])
    ends = np.cumsum(lengths)
    at = 0
    while at < len(lengths):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield batch.slice(at, to - at)
        at = to


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each row, NULL as empty."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.zeros(0, np.uint8) if data is None else np.frombuffer(data, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets.astype(np.int64) - int(offsets[0])


def _cuts(space: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Split the bytes into chunks that end where no word continues."""
    at, n = 0, len(space)
    while at < n:
        to = min(n, at + CHUNK)
        if to < n:
            gaps = np.flatnonzero(space[at:to])
            row = int(offsets[np.searchsorted(offsets, to, "right") - 1])
            if len(gaps) or row > at:
                to = max(row, at + int(gaps[-1]) + 1 if len(gaps) else 0)
            else:
                after = int(np.argmax(space[to:])) if space[to:].any() else n - to
                to = min(to + after, int(offsets[np.searchsorted(offsets, to, "left")]))
        yield at, to
        at = to


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of the first word of each row."""
    inside = ~SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    at = offsets[:-1][filled]
    first[at] = inside[at]
    at = offsets[1:][filled] - 1
    last[at] = inside[at]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_hashes(column: pa.Array, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of the column, and the index of the first word of each row.

    ``lower`` treats A-Z as a-z. NULL and empty texts have no words.
    """
    data, offsets = buffers(column)
    table = _BYTES_LOWER if lower else _BYTES
    space = SPACE[data]
    found, counts = [np.zeros(0, np.uint64)], np.zeros(len(offsets), np.int64)
    for at, to in _cuts(space, offsets):
        rows = np.clip(offsets, at, to) - at
        starts, ends, first = word_bounds(data[at:to], rows)
        size = max(CHUNK, to - at) + 1
        sums = np.zeros(to - at + 1, np.uint64)
        np.cumsum(table[data[at:to]] * _powers(_BASE, size)[: to - at], out=sums[1:])
        found.append(mix((sums[ends] - sums[starts]) * _powers(_INVERSE, size)[starts]))
        counts += first
    return np.concatenate(found), counts


def sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` consecutive words, by the index of its first word."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total *= np.uint64(_BASE)
        total += words[i : i + n]
    return mix(total)


def shingle_sets(column: pa.Array, size: int, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of ``size`` words of every row, sorted, and each row's offset.

    A row with fewer words has its whole sequence as one shingle; one without words has none.
    """
    words, first = word_hashes(column, lower)
    runs = sequence_hashes(words, size)
    sets, counts = [np.zeros(0, np.uint64)], [0]
    for at, to in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if to - at >= size:
            own = np.sort(runs[at : to - size + 1])
            own = own[np.concatenate(([True], own[1:] != own[:-1]))]
        else:
            own = sequence_hashes(words[at:to], to - at) if to > at else words[:0]
        sets.append(own)
        counts.append(len(own))
    return np.concatenate(sets), np.cumsum(counts)
