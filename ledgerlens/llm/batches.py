"""NumPy helpers over Arrow batches of texts: size-bounded slices, word spans and position-independent hashes.

All functions work on the UTF-8 bytes of many texts at once. Substring hashes come from prefix sums of a polynomial
over the bytes modulo 2**64, so the hash of any span costs the same whatever its length.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 512 << 10
_BASE = 0x9E3779B97F4A7C1D | 5  # odd, so that it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER_VALUE = _BYTE_VALUE.copy()
_LOWER_VALUE[65:91] = _BYTE_VALUE[97:123]


@functools.cache
def _slice_powers(sign: int) -> np.ndarray:
    return _powers(2 * SLICE_BYTES, sign)


def _powers(n: int, sign: int) -> np.ndarray:
    step = np.full(n, _BASE if sign > 0 else _BASE_INVERSE, np.uint64)
    step[0] = 1
    return np.cumprod(step)


def _power(n: int, sign: int) -> np.ndarray:
    """The first ``n`` powers of the base or of its inverse; only as many as slices need are kept between calls."""
    return _slice_powers(sign)[:n] if n <= 2 * SLICE_BYTES else _powers(n, sign)


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``limit`` bytes each, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each begins (one more entry than texts). Null counts as empty."""
    column = pc.fill_null(column, "")
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


class SpanHasher:
    """Hashes of byte spans that depend on their bytes only, not on where they stand."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_LOWER_VALUE if lower else _BYTE_VALUE)[data] * _power(len(data), 1), out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * _power(len(self.sums), -1)[start])

    def windows(self, size: int) -> np.ndarray:
        """The hash of every span of ``size`` bytes, by where it begins."""
        return mix((self.sums[size:] - self.sums[:-size]) * _power(len(self.sums), -1)[: len(self.sums) - size])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word (a run of bytes other than space and 0x09-0x0D), and its text's number."""
    inside = ~WHITE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | first[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | first[1:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return start, end, np.searchsorted(offsets, start, side="right") - 1


def shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of ``n`` consecutive word hashes."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out = out * np.uint64(_BASE) + hashes[k : k + count]
    return mix(out)
