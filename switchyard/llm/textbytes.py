"""Whole texts as flat byte arrays, for operators that work on them with numpy.

An Arrow string column already holds its texts as one run of UTF-8 bytes with
offsets.  The functions here cut such a column into slices of bounded size and
find and hash the words in a slice without making a Python object per word.
Words are runs of anything but space and the control characters 9 to 13.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SLICE_TEXTS = (1 << 16) - 1

_WORD = np.ones(256, bool)
_WORD[[32, 9, 10, 11, 12, 13]] = False

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.random.default_rng(20231).integers(1, 1 << 63, 256).astype(np.uint64)
_powers = {base: np.ones(1, np.uint64) for base in (_BASE, _INVERSE)}


def flat(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offsets of its texts; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, pa.scalar("", column.type))
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8), offsets.astype(np.int64)


def slices(column, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, offsets)`` of runs of texts of about ``size`` bytes; a longer text comes alone."""
    data, offsets = flat(column)
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        j = min(j, i + SLICE_TEXTS)
        yield i, j, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        i = j


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the index of its first word (and the total)."""
    inside = _WORD[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:-1]
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def release() -> None:
    """Hand memory that is no longer used back, as a worker serves many groups and steps."""
    _powers.update({base: np.ones(1, np.uint64) for base in _powers})
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def powers(base: int, n: int) -> np.ndarray:
    """At least ``n`` powers of an odd base modulo 2**64."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 2 * SLICE_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; equal values stay equal, different ones different."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def rolling(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hashes`` takes the hash of any run of ``values`` (64-bit)."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values))[: len(values)], dtype=np.uint64, out=out[1:])
    return out


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of runs, equal for equal contents wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts])


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTES[data]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return span_hashes(rolling(_BYTES[data]), starts, ends)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of several runs, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


class WordIds:
    """Ids of words, computed once for each distinct word that a worker meets.

    ``encode`` takes a list of distinct words (as bytes) and returns their ids in one
    array and how many each has.  The memory is emptied when it holds ``limit`` words.
    """

    def __init__(self, encode, limit: int = 1_000_000):
        self.encode, self.limit = encode, limit
        self.clear()

    def clear(self) -> None:
        self.rows: dict[int, int] = {}
        self.ids, self.begins, self.lengths = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all given words in one array, and how many each word has."""
        distinct, first, which = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.rows) > self.limit:
            self.clear()
        keys = distinct.tolist()
        new = [i for i, key in enumerate(keys) if key not in self.rows]
        if new:
            raw = data.tobytes()
            ids, lengths = self.encode([raw[a:b] for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist())])
            self.rows.update(zip((keys[i] for i in new), range(len(self.rows), len(self.rows) + len(new))))
            self.begins = np.concatenate([self.begins, len(self.ids) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        rows = np.fromiter(map(self.rows.__getitem__, keys), np.int64, len(keys))[which]
        lengths = self.lengths[rows]
        return self.ids[ranges(self.begins[rows], lengths)], lengths
