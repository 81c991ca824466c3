"""Exact encoding with a tokenizer file, faster where chunks of text repeat."""

from __future__ import annotations

import functools
import itertools
import json
import os
from collections import defaultdict
from collections.abc import Iterator, Sequence

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from ledgerlens.llm.batches import slices, utf8
from ledgerlens.llm.chunks import ChunkTable, breaks, cut


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """How many bytes of text each token id stands for; None where that depends on the text."""
    parts = json.loads(tokenizer.to_str())
    split = parts["pre_tokenizer"] or {}
    if parts["normalizer"] or parts["post_processor"] or split.get("type") != "ByteLevel" or split["add_prefix_space"]:
        return None
    added = {token["id"]: len(token["content"].encode()) for token in parts["added_tokens"]}
    vocabulary = tokenizer.get_vocab()  # one character for each byte
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    for token, number in vocabulary.items():
        sizes[number] = added.get(number, len(token))
    return sizes


class Encoder:
    """Token ids of whole texts, without added special tokens."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_type = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.token_bytes = _token_bytes(self.tokenizer)
        self.table = ChunkTable(self._each if self.token_bytes is None else self._joined, ["<u4"])

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, list[int]]:
        ids = [found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.fromiter(itertools.chain.from_iterable(ids), "<u4"), [len(x) for x in ids]

    def _each(self, chunks: list[str]) -> list[tuple[np.ndarray, Sequence[int]]]:
        return [self._encode(chunks)]

    def _joined(self, chunks: list[str]) -> list[tuple[np.ndarray, Sequence[int]]]:
        """As ``_each``, in half the time: chunks are joined to long texts, and the tokens' bytes tell them apart."""
        data, offsets = utf8(pa.array(chunks, pa.string()))
        alone = np.flatnonzero(~breaks(data)[offsets[:-1]])  # a text with the chunk before would not be cut here
        ids, _ = self._encode(["".join(chunks[a:b]) for a, b in itertools.pairwise([*alone.tolist(), len(chunks)])])
        ends = np.concatenate([[0], np.cumsum(self.token_bytes[ids])])
        last = np.searchsorted(ends, offsets)
        if ends[-1] != offsets[-1] or (ends[last] != offsets).any():
            return self._each(chunks)
        return [(ids, np.diff(last))]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where those of each begin (one more entry than texts).

        A null text counts as empty.
        """
        chunks, first = cut(texts)
        return self.table.joined(self.table.find(chunks), first)


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder for each tokenizer file and worker."""
    return Encoder(path)


def binary_rows(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Each row's part of ``values`` as bytes; ``starts`` has one entry more than there are rows."""
    offsets = pa.py_buffer((starts * values.itemsize).astype(np.int32))
    return pa.BinaryArray.from_buffers(pa.binary(), len(starts) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(values))])


def with_token_ids(docs: DataFrame, tokenizer: str, end_id: int, queue: str) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``ids`` in place of ``text``, each document followed by ``end_id``.

    Ids are little-endian unsigned integers, of 16 bits where the vocabulary fits, else of 32 (``Encoder.id_type``).
    ``place`` is the number of tokens before the document among those that its task has met with the same ``queue``.
    """
    kept = docs.drop("text", "n_tokens", "ids", "task", "place").schema.fields
    own = [T.StructField(name, T.LongType()) for name in ("n_tokens", "task", "place")]
    schema = T.StructType([*kept, *own, T.StructField("ids", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, met = TaskContext.get().partitionId(), defaultdict(int)
        for batch in slices(batches, "text"):
            ids, starts = encoder(tokenizer).encode(batch.column("text"))
            ids = np.insert(ids, starts[1:], end_id).astype(encoder(tokenizer).id_type)
            starts = starts + np.arange(len(starts))
            place = []
            for key, size in zip(batch.column(queue).to_pylist(), np.diff(starts).tolist()):
                place.append(met[key])
                met[key] += size
            own = [pa.array(np.diff(starts)), pa.array([task] * len(place), pa.int64()), pa.array(place, pa.int64()), binary_rows(ids, starts)]
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), *own], schema.names)

    return docs.mapInArrow(run, schema)
