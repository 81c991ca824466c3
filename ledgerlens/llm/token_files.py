"""Token ids in raw files, found by key through a minimal perfect hash.

Documents are encoded in ascending key order into shards of two files each:

* ``.ids`` holds the ids of its documents end to end, as little-endian unsigned integers of 16 bits, or of 32 if the
  vocabulary needs them.
* ``.index`` is a sequence of arrays in NumPy's format: the levels of the hash, for each hash value a key's
  fingerprint, first document and number of documents, where each document begins, and the bytes an id takes.

The hash gives every key of a shard a number of its own below the number of keys, so a lookup costs the same in any
shard. The fingerprint is a bijection of the key: an unknown key is never mistaken for a stored one, and a shard can
list its keys.

Defined results: a null text counts as empty and has only its end id; documents with equal keys are all kept, and a
lookup returns each of them; null keys come last and are stored as the least 64-bit integer.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.batches import mix, slices
from ledgerlens.llm.tables import read_documents, work_folder, written
from ledgerlens.llm.tokenizing import encoder

END_ID = 2
NO_KEY = -(1 << 63)
SLOTS_PER_KEY = 2
MANIFEST = "shard int, path string, documents bigint, tokens bigint"


def _place(fingerprints: np.ndarray, level: int, slots: int) -> np.ndarray:
    return (mix(fingerprints + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % (1 << 64))) % np.uint64(slots)).astype(np.int64)


class PerfectHash:
    """Numbers ``n`` distinct 64-bit fingerprints from 0 to ``n`` - 1.

    A level keeps the keys that fall into a slot of their own; the others go on to the next, smaller level. A key's
    number is the count of kept slots before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        kept = [int(level.sum()) for level in levels]
        self.before = [np.cumsum(level) - level + done for level, done in zip(levels, np.cumsum([0, *kept]))]

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> PerfectHash:
        levels = []
        while len(fingerprints):
            slots = SLOTS_PER_KEY * len(fingerprints) + 1
            at = _place(fingerprints, len(levels), slots)
            alone = np.bincount(at, minlength=slots) == 1
            levels.append(alone)
            fingerprints = fingerprints[~alone[at]]
        return cls(levels)

    def __call__(self, fingerprints: np.ndarray) -> np.ndarray:
        """Each fingerprint's number; one that was never added gets any number, or -1."""
        out, left = np.full(len(fingerprints), -1), np.arange(len(fingerprints))
        for k, level in enumerate(self.levels):
            at = _place(fingerprints[left], k, len(level))
            found = level[at]
            out[left[found]] = self.before[k][at[found]]
            left = left[~found]
        return out


@dataclass
class ShardIndex:
    """Where the documents of each key stand in a shard's ids."""

    hash: PerfectHash
    fingerprints: np.ndarray
    first: np.ndarray
    count: np.ndarray
    starts: np.ndarray
    id_bytes: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, lengths: np.ndarray, id_bytes: int = 4) -> ShardIndex:
        """``keys`` of the documents in order, equal ones side by side, and their numbers of ids."""
        own, first, count = np.unique(keys, return_index=True, return_counts=True)
        fingerprints = mix(own.view(np.uint64))
        numbered = PerfectHash.of(fingerprints)
        order = np.argsort(numbered(fingerprints))
        return cls(numbered, fingerprints[order], first[order], count[order], np.concatenate([[0], np.cumsum(lengths)]),
                   np.array([id_bytes]))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first document of each key and how many follow each other; 0 documents for an unknown key."""
        if not len(self.fingerprints):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        wanted = mix(np.asarray(keys, np.int64).view(np.uint64))
        at = self.hash(wanted)
        known = (at >= 0) & (self.fingerprints[at] == wanted)
        return np.where(known, self.first[at], 0), np.where(known, self.count[at], 0)

    def keys(self) -> np.ndarray:
        """All keys, in the order of their documents."""
        x = self.fingerprints[np.argsort(self.first)]
        for factor, shift in ((0x94D049BB133111EB, 31), (0xBF58476D1CE4E5B9, 27), (1, 30)):  # mix(), backwards
            x = x ^ (x >> np.uint64(shift)) ^ (x >> np.uint64(2 * shift))
            x = x * np.uint64(pow(factor, -1, 1 << 64))
        return x.view(np.int64)

    def save(self, fs: FileSystem, path: str) -> None:
        with fs.open_output_stream(path) as file:
            sizes = np.array([len(level) for level in self.hash.levels], np.int64)
            bits = [np.packbits(level) for level in self.hash.levels]
            for array in (sizes, *bits, self.fingerprints, self.first, self.count, self.starts, self.id_bytes):
                np.lib.format.write_array(file, array, allow_pickle=False)

    @classmethod
    def load(cls, fs: FileSystem, path: str) -> ShardIndex:
        with fs.open_input_stream(path) as file:
            def read() -> np.ndarray:
                return np.lib.format.read_array(file, allow_pickle=False)

            levels = [np.unpackbits(read(), count=int(size)).astype(bool) for size in read()]
            return cls(PerfectHash(levels), read(), read(), read(), read(), read())


class Shard:
    """Keyed access to one shard; ``path`` lacks the suffix."""

    def __init__(self, path: str):
        self.fs, self.path = FileSystem.from_uri(path)
        self.index = ShardIndex.load(self.fs, self.path + ".index")
        self.id_bytes = int(self.index.id_bytes[0])

    def ids(self, raw: bytes) -> np.ndarray:
        return np.frombuffer(raw, f"<u{self.id_bytes}").astype("<u4")

    def get(self, key: int) -> list[np.ndarray]:
        """The ids of every document with this key."""
        first, count = (int(x[0]) for x in self.index.find(np.array([key])))
        starts = self.index.starts
        with self.fs.open_input_file(self.path + ".ids") as file:
            return [self.ids(file.read_at(self.id_bytes * int(starts[k + 1] - starts[k]), self.id_bytes * int(starts[k])))
                    for k in range(first, first + count)]


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Write ``docs`` (doc_id, text) as shards in the shared ``folder``; return its manifest, one row for each shard.

    Each attempt of a task writes files of its own, and the manifest names those of the attempt that succeeded.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        keys, lengths, file = [], [], None
        shard = TaskContext.get().partitionId()
        fs, top = FileSystem.from_uri(folder)
        name = f"shard-{shard:06d}-{uuid.uuid4().hex[:12]}"
        id_bytes = 2 if max(encoder(tokenizer).tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        for batch in slices(batches, "text"):
            if file is None:
                fs.create_dir(top)
                file = fs.open_output_stream(f"{top}/{name}.ids")
            ids, starts = encoder(tokenizer).encode(batch.column("text"))
            file.write(np.insert(ids, starts[1:], end_id).astype(f"<u{id_bytes}").tobytes())
            lengths.append(np.diff(starts) + 1)
            keys.append(batch.column("doc_id").fill_null(NO_KEY).to_numpy())
        if file is not None:
            file.close()
            index = ShardIndex.of(np.concatenate(keys), np.concatenate(lengths), id_bytes)
            index.save(fs, f"{top}/{name}.index")
            row = (shard, f"{folder}/{name}", len(index.starts) - 1, int(index.starts[-1]))
            types = (pa.int32(), pa.string(), pa.int64(), pa.int64())
            yield pa.record_batch([pa.array([x], t) for x, t in zip(row, types)], ["shard", "path", "documents", "tokens"])

    order = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    dealt = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    return written(dealt.mapInArrow(run, MANIFEST), folder, "manifest")


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document of the shards: doc_id, start, n_tokens, ids_crc32. ``start`` counts the ids of all before it."""
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = manifest.withColumn("base", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))  # one row for each shard

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            shard = Shard(row["path"])
            keys = shard.index.keys()
            first, count = shard.index.find(keys)
            documents = np.concatenate([np.arange(a, a + n) for a, n in zip(first, count)])
            starts = shard.index.starts
            with shard.fs.open_input_stream(shard.path + ".ids") as file:
                for k in range(0, len(documents), 10_000):
                    some = documents[k : k + 10_000]
                    sizes = starts[some + 1] - starts[some]
                    own = np.repeat(keys, count)[k : k + 10_000]
                    yield pa.record_batch({
                        "doc_id": pa.array(own, mask=own == NO_KEY), "start": pa.array(starts[some] + row["base"]),
                        "n_tokens": pa.array(sizes), "ids_crc32": pa.array(
                            [zlib.crc32(shard.ids(file.read(shard.id_bytes * int(n))).tobytes()) for n in sizes], pa.int64()),
                    })

    dealt = shards.repartition(max(1, manifest.count()))
    return dealt.mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_token_files(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files and read them back: where each stands, and a checksum of its ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_token_files(write_token_files(read_documents(spark, folder), tokenizer, work_folder(spark, "token-files")))
