"""Words and word hashes of whole text columns, computed on Arrow byte buffers.

A word is a run of bytes other than space and 0x09-0x0D.  All functions work on
one slice of rows at a time, so memory follows the slice and not the column.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODES = np.random.default_rng(20240917).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 - 0x10  # odd, so it has an inverse modulo 2**64
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits; equal values stay equal, different ones different."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _base_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers 0 to n-1 and their inverses, modulo 2**64."""
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            row = np.full(size, base, np.uint64)
            row[0] = 1
            _powers[k] = np.cumprod(row, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


class RangeHash:
    """Hashes of any ranges of a sequence of 64-bit codes, from one running sum."""

    def __init__(self, codes: np.ndarray):
        up, self.down = _base_powers(len(codes) + 1)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * up[:-1], dtype=np.uint64, out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


class Words:
    """The words of some rows: byte ranges ``start``/``end``, the ``row`` of each, and ``splits``,
    the number of words before each row (one more entry than rows)."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        self.data = _LOWER[data] if lower else data
        self.offsets = offsets
        inside = ~_SPACE[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1] | edge[1:-1]
        last[:-1] &= ~inside[1:] | edge[1:-1]
        self.start = np.flatnonzero(first)
        self.end = np.flatnonzero(last) + 1
        self.splits = np.searchsorted(self.start, offsets)
        self.row = np.repeat(np.arange(len(offsets) - 1), np.diff(self.splits))
        self._ranges = None

    @property
    def ranges(self) -> RangeHash:
        if self._ranges is None:
            self._ranges = RangeHash(_BYTE_CODES[self.data])
        return self._ranges

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return self.ranges.of(self.start, self.end)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and each row's offsets in them; null rows are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, ends, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array | pa.ChunkedArray, lower: bool = False, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, Words]]:
    """(first row, row after the last, words) for runs of rows of about ``slice_bytes`` or one longer row."""
    at = 0
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        data, offsets = utf8(chunk)
        lo = 0
        while lo < len(chunk):
            hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + slice_bytes, "right")) - 1)
            yield at + lo, at + hi, Words(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo], lower)
            lo = hi
        at += len(chunk)


def counted(values: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and how often each occurs or its weights' sum."""
    if not len(values):
        return values, np.zeros(0, np.int64)
    if weights is not None:
        order = np.argsort(values, kind="stable")
        values, weights = values[order], weights[order]
    else:
        values = np.sort(values)
    first = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
    if weights is None:
        return values[first], np.diff(np.append(first, len(values)))
    return values[first], np.add.reduceat(weights, first)


class Members:
    """Tells which 64-bit values belong to a set.  Most of the others fall out at a table of flags."""

    def __init__(self, values: np.ndarray):
        self.ordered = np.unique(values)
        self.mask = np.uint64((1 << max(10, (8 * len(self.ordered)).bit_length())) - 1)
        self.flags = np.zeros(int(self.mask) + 1, bool)
        self.flags[self.ordered & self.mask] = True

    def __len__(self) -> int:
        return len(self.ordered)

    def have(self, values: np.ndarray) -> np.ndarray:
        found = self.flags[values & self.mask]
        some = np.flatnonzero(found)
        if len(some):
            near = np.minimum(np.searchsorted(self.ordered, values[some]), len(self.ordered) - 1)
            found[some] = self.ordered[near] == values[some]
        return found


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A string array from bytes and row offsets."""
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(data))
