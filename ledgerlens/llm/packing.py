"""Packing documents into token sequences: best-fit decreasing, repacked until a bound certifies the result.

Pieces are dealt into partitions, and each packs its own by best-fit decreasing. A dual feasible function maps piece
lengths so that the mapped sum over the capacity can't exceed the number of sequences any packing needs. A partition
that reaches this lower bound is done. The others keep their full sequences and hand in the pieces of the rest, which
are dealt anew and packed together, until no partition has a gap or a round saves nothing.

Defined results: a null text counts as empty and still has its end id; repeated rows are packed one by one; only
documents longer than a sequence are cut, all pieces but the first then filling one.
"""

from __future__ import annotations

import itertools
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.batches import slices
from ledgerlens.llm.tables import read_documents, work_folder, written
from ledgerlens.llm.tokenizing import binary_rows, encoder

CAPACITY = 2048
END_ID = 0
PIECES_PER_PARTITION = 20_000  # at most 80 MB of ids of 16 bits
MOST_ROUNDS = 4


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence of each piece, by best-fit decreasing."""
    sequence = np.zeros(len(lengths), np.int64)
    open_at: dict[int, list[int]] = {}  # free space: sequences with that much
    spaces: list[int] = []  # the free spaces that occur, in order
    used = 0
    for k in np.argsort(-lengths, kind="stable"):
        size = int(lengths[k])
        at = bisect_left(spaces, size)
        if at < len(spaces):
            space = spaces[at]
            chosen = open_at[space].pop()
            if not open_at[space]:
                del open_at[space], spaces[at]
        else:
            space, chosen, used = capacity, used, used + 1
        sequence[k] = chosen
        if space > size:
            if space - size not in open_at:
                open_at[space - size] = []
                insort(spaces, space - size)
            open_at[space - size].append(chosen)
    return sequence


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the sequences any packing needs.

    For each threshold t up to half the capacity, pieces longer than capacity - t count as a full sequence, pieces
    shorter than t as nothing, and the others as they are. This is a dual feasible function; t = 0 gives the sum.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    t = np.arange(capacity // 2 + 1)
    below = np.where(t > 0, total[np.maximum(t - 1, 0)], 0)
    mapped = (number[-1] - number[capacity - t]) * capacity + total[capacity - t] - below
    return int(-(-mapped.max() // capacity))


def pack(pieces: DataFrame, capacity: int = CAPACITY, length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in sequences of at most ``capacity`` tokens.

    Lengths must lie between 1 and ``capacity``.
    """
    spark, folder = pieces.sparkSession, work_folder(pieces.sparkSession, "packing")
    pieces = pieces.drop("sequence_id", "offset")
    names = pieces.columns
    placed = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType()), T.StructField("settled", T.BooleanType())]
    schema = T.StructType([*pieces.schema.fields, *placed])
    waiting = written(pieces, folder, "pieces", "zstd")
    count, done, before = waiting.count(), [], None
    for turn in range(MOST_ROUNDS):
        partitions = max(1, -(-count // PIECES_PER_PARTITION))

        def run(batches: Iterator[pa.RecordBatch], turn: int = turn, last: bool = turn == MOST_ROUNDS - 1) -> Iterator[pa.RecordBatch]:
            from pyspark import TaskContext

            held = [batch for batch in batches if batch.num_rows]
            if not held:
                return
            rows = pa.Table.from_batches(held)
            lengths = rows[length].to_numpy().astype(np.int64)
            sequence = best_fit(lengths, capacity)
            fill = np.bincount(sequence, lengths).astype(np.int64)
            settled = last or len(fill) == least_sequences(lengths, capacity)
            order = np.argsort(sequence, kind="stable")
            placed = np.cumsum(lengths[order]) - lengths[order]
            first = np.flatnonzero(np.diff(sequence[order], prepend=-1))
            offset = np.empty(len(rows), np.int64)
            offset[order] = placed - placed[first][sequence[order]]
            number = (turn << 56) + (TaskContext.get().partitionId() << 32)
            for name, values in (("sequence_id", number + sequence), ("offset", offset), ("settled", settled | (fill == capacity)[sequence])):
                rows = rows.append_column(name, pa.array(values))
            yield from rows.to_batches()

        dealt = waiting.repartition(partitions) if partitions > 1 else waiting.coalesce(1)
        packed = written(dealt.mapInArrow(run, schema), folder, f"round-{turn}", "zstd")
        done.append(packed.filter("settled"))
        left = packed.filter("NOT settled")
        count, sequences = left.agg(F.count(F.lit(1)), F.count_distinct("sequence_id")).first()
        if not count:
            break
        if partitions == 1 or before is not None and sequences >= before:
            done.append(left)
            break
        before, waiting = sequences, left.select(*names)
    out = done[0]
    for part in done[1:]:
        out = out.unionAll(part)
    return out.drop("settled")


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pieces of the tokenised documents (doc_id, text), each document followed by ``end_id``.

    Columns: doc_id, piece, start, length, ``ids_crc32`` (of the ids as unsigned 32-bit integers) and ``ids``, as narrow
    as the vocabulary allows. All integers are little-endian.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids, starts = encoder(tokenizer).encode(batch.column("text"))
            ids, starts = np.insert(ids, starts[1:], end_id), starts + np.arange(len(starts))
            total = np.diff(starts)
            pieces = -(-total // capacity)
            owner = np.repeat(np.arange(len(total)), pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = np.where(piece > 0, (total[owner] - 1) % capacity + 1 + (piece - 1) * capacity, 0)
            cuts = np.append(starts[owner] + start, len(ids))
            raw = memoryview(ids.astype("<u4")).cast("B")
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in itertools.pairwise(cuts.tolist())]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(owner)), "piece": pa.array(piece, pa.int32()), "start": pa.array(start),
                "length": pa.array(np.diff(cuts)), "ids_crc32": pa.array(sums, pa.int64()),
                "ids": binary_rows(ids.astype(encoder(tokenizer).id_type), cuts),
            })

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids binary"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, schema)


def with_wide_ids(packed: DataFrame) -> DataFrame:
    """``packed`` (with ``length`` and ``ids``) with all ids as little-endian unsigned 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids"):
            wide = [np.frombuffer(ids, f"<u{len(ids) // n}").astype("<u4").tobytes() for ids, n in zip(batch.column("ids").to_pylist(), batch.column("length").to_pylist())]
            yield batch.set_column(batch.schema.get_field_index("ids"), "ids", pa.array(wide, pa.binary()))

    return packed.mapInArrow(run, packed.schema)


def _packed(docs: DataFrame, tokenizer: str | None) -> DataFrame:
    packed = pack(token_pieces(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "ids", "sequence_id", "offset")


def packed_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """The pieces of all documents with their ids, the ids' checksum and their place in a sequence."""
    return with_wide_ids(_packed(docs, tokenizer))


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens stand in training sequences of at most 2048 tokens."""
    return _packed(read_documents(spark, folder), None).drop("ids")
