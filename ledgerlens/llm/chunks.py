"""What a tokenizer does with each distinct chunk of text, worked out once per worker.

The supported tokenizers never join characters across a single space that stands between two visible characters. So a
text is cut before each such space, and what holds for the text is what holds for its chunks, end to end. Chunks repeat
a lot: Arrow numbers the distinct ones of a slice of texts, and a table keeps the answers for those met before.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from ledgerlens.llm.batches import utf8

KEPT_CHUNKS = 1_000_000
KEPT_BYTES = 96 << 20

# Bytes that end a visible character of one byte, and bytes that begin a visible character. Only characters that no
# library counts as white space or as a combining mark are taken; fewer cuts are still right.
_ASCII = np.zeros(256, bool)
_ASCII[0x21:0x7F] = True
_BEGINS = _ASCII.copy()
_BEGINS[0xC3:0xCC] = _BEGINS[0xCE:0xE0] = _BEGINS[0xE4:0xEF] = True
_TWO_BYTES = np.zeros(256, bool)
_TWO_BYTES[0xC3:0xCC] = _TWO_BYTES[0xCE:0xE0] = True


def breaks(data: np.ndarray) -> np.ndarray:
    """For each byte, and the end, whether a text with the bytes ``data`` may be cut before it."""
    begins = np.zeros(len(data) + 1, bool)
    if len(data) > 2:
        ends = _ASCII[data[:-2]]
        ends[1:] |= (data[1:-2] >= 0x80) & _TWO_BYTES[data[:-3]]
        begins[1:-2] = (data[1:-1] == 0x20) & ends & _BEGINS[data[2:]]
    return begins


def cut(column: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The chunks of all texts end to end, and at which chunk each text begins (one more entry than texts)."""
    data, offsets = utf8(column)
    begins = breaks(data)
    last = offsets[1:] - 1
    begins[last[last >= 0]] = False  # a space at the end of a text
    begins[offsets] = True
    starts = np.flatnonzero(begins)
    chunks = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data))
    return chunks.dictionary_encode(), np.searchsorted(starts, offsets)


class ChunkTable:
    """The arrays that ``compute`` gives for each of a list of chunks, kept for as long as they fit.

    For every type in ``types``, ``compute`` returns the arrays of all chunks end to end, and their sizes.
    """

    def __init__(self, compute: Callable[[list[str]], Sequence[tuple[np.ndarray, Sequence[int]]]], types: Sequence[str]):
        self.compute, self.types = compute, types
        self._clear()

    def _clear(self) -> None:
        self.number: dict[str, int] = {}
        self.values = [np.empty(0, t) for t in self.types]
        self.starts = [np.zeros(1, np.int64) for _ in self.types]

    def find(self, chunks: pa.DictionaryArray) -> np.ndarray:
        """The row of the table for each chunk; valid until the next call."""
        if len(self.number) > KEPT_CHUNKS or sum(v.nbytes for v in self.values) > KEPT_BYTES:
            self._clear()
        distinct = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        rows = np.fromiter(map(self.number.get, distinct, itertools.repeat(-1)), np.int64, len(distinct))
        missing = np.flatnonzero(rows < 0)
        if len(missing):
            new = [distinct[k] for k in missing.tolist()]
            for k, (values, sizes) in enumerate(self.compute(new)):
                self.starts[k] = np.concatenate([self.starts[k], self.starts[k][-1] + np.cumsum(sizes)])
                self.values[k] = np.concatenate([self.values[k], values])
            rows[missing] = np.arange(len(self.number), len(self.number) + len(new))
            self.number.update(zip(new, rows[missing].tolist()))
        return rows[chunks.indices.to_numpy(zero_copy_only=False)]

    def joined(self, rows: np.ndarray, first: np.ndarray, k: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The ``k``-th arrays of ``rows`` end to end, and where those of each text begin; ``first`` is as by ``cut``."""
        starts = self.starts[k]
        size = starts[rows + 1] - starts[rows]
        to = np.concatenate([[0], np.cumsum(size)])
        values = self.values[k][np.repeat(starts[rows] - to[:-1], size) + np.arange(to[-1])]
        return values, to[first]
