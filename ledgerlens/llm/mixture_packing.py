"""Packing in which every sequence holds the mixture of the whole: deficit round-robin over queues of sources.

Each source is a queue of documents in the order of the table. A window is one sequence of the packed output; for each window, every
source earns tokens in proportion to its share of the corpus, and the sources take turns to spend what they have earned.
What a source could not spend, or was lent to fill a window, is carried to the next window. So each window is full, and
each source stays within a few tokens of its target at any point of the output.

The output is built in partitions of some million tokens. A source's queue is cut where its share of a partition ends,
inside a document if need be: the balance at which one partition stops is the one at which the next begins, and none
has to wait for another. Places in a queue come from sums over the tasks that encoded it, so nothing is sorted and ids are
shuffled once.

Documents are cut freely, and each token lies in exactly one piece. The tokens that do not fill a last whole sequence
of a partition go into sequences whose lengths are powers of two, which need no padding.

Defined results: a null text counts as empty and still has its end id; rows without a source form a source of their own;
repeated rows are packed one by one; an empty table gives no pieces.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import read_documents, work_folder, written
from ledgerlens.llm.tokenizing import binary_rows, with_token_ids

CAPACITY = 2048
END_ID = 1
LEAST_TURN = 64  # a source waits until it has earned this many tokens, so that documents are not cut into crumbs
TOKENS_PER_PARTITION = 4_000_000
PIECES = "doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint, ids binary, sequence_id bigint, offset bigint"


def sequence_lengths(total: int, capacity: int) -> list[int]:
    """Lengths of the sequences for ``total`` tokens: full ones, then powers of two that add up to the rest."""
    rest = total % capacity
    return [capacity] * (total // capacity) + [1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def take_turns(supply: np.ndarray, lengths: list[int], least: int = LEAST_TURN) -> np.ndarray:
    """The turns that fill sequences of the given ``lengths`` from queues of ``supply`` tokens, all of them in the end.

    One row for each turn: queue, first token taken from it, number of tokens, sequence, place in the sequence.
    """
    share, taken, earned = supply / max(1, supply.sum()), np.zeros(len(supply), np.int64), np.zeros(len(supply))
    turns, last = [], -1
    for sequence, length in enumerate(lengths):
        earned += share * length
        ready = np.flatnonzero((earned >= least) & (taken < supply))
        ready = np.roll(ready, -int(np.searchsorted(ready, last, side="right"))).tolist()
        free = length
        while free:
            # Once nobody has earned a turn, the source that is owed most is lent what the window still holds.
            queue = ready.pop(0) if ready else int(np.argmax(np.where(taken < supply, earned, -np.inf)))
            size = int(min(free, supply[queue] - taken[queue], max(least, earned[queue])))
            turns.append((queue, taken[queue], size, sequence, length - free))
            taken[queue] += size
            earned[queue] -= size
            free, last = free - size, queue
    return np.array(turns, np.int64).reshape(-1, 5)


def _fill(capacity: int, least: int):
    """Pack one partition: the documents' parts in ``rows`` become pieces with a place in a sequence."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("source", "ascending"), ("place", "ascending")]).combine_chunks()
        size = rows["size"].to_numpy()
        source = rows["source"].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)
        width = len(rows["ids"][0].as_py()) // int(size[0])
        ids = np.frombuffer(b"".join(rows["ids"].to_pylist()), f"<u{width}").astype("<u4")
        supply = np.bincount(source, size).astype(np.int64)
        # Sources are numbered as they appear, so the queues stand end to end in ``ids``.
        queue, first, _, sequence, offset = take_turns(supply, sequence_lengths(len(ids), capacity), least).T
        turn = (np.cumsum(supply) - supply)[queue] + first
        order = np.argsort(turn)
        turn, sequence, offset = turn[order], sequence[order], offset[order]
        begins = np.cumsum(size) - size
        cuts = np.union1d(turn, begins)
        owner, by = np.searchsorted(begins, cuts, side="right") - 1, np.searchsorted(turn, cuts, side="right") - 1
        cuts = np.append(cuts, len(ids))
        part = int(rows["part"][0].as_py())
        return pa.table({
            "doc_id": rows["doc_id"].take(owner), "source": rows["source"].take(owner),
            "start": rows["start"].to_numpy()[owner] + cuts[:-1] - begins[owner], "length": np.diff(cuts),
            "doc_tokens": rows["n_tokens"].take(owner), "ids": binary_rows(ids, cuts),
            "sequence_id": (part << 32) + sequence[by], "offset": offset[by] + cuts[:-1] - turn[by],
        })

    return run


def pack_mixture(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID, least: int = LEAST_TURN) -> DataFrame:
    """The documents (doc_id, source, text) as pieces of sequences that all hold the corpus's mixture of sources.

    Columns: doc_id, source, ``start`` (ids of the document before the piece), length, ``doc_tokens`` (ids of the whole
    document), ``ids`` (little-endian unsigned 32-bit), sequence_id and ``offset``, the place there. ``end_id`` follows
    each document. To pack another mixture, repeat or leave out documents first.
    """
    folder = work_folder(docs.sparkSession, "mixture-packing")
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("source").cast("string"), "text")
    # Once written, tasks and places stay the same whatever is computed again.
    rows = written(with_token_ids(docs, tokenizer, end_id, "source"), folder, "tokens", "zstd")
    total = rows.agg(F.sum("n_tokens")).first()[0] or 0
    ranges = rows.groupBy(F.col("source").alias("of"), F.col("task").alias("at")).agg(F.sum("n_tokens").alias("n"))
    source = Window.partitionBy("of")
    earlier = source.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("of", "at", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(source).alias("supply"))
    # Spark knows the size of a written table: while it is small, the ids stay where they are for this join.
    ranges = written(ranges, folder, "ranges")
    rows = rows.join(ranges, rows["source"].eqNullSafe(ranges["of"]) & (rows["task"] == ranges["at"]))
    rows = rows.withColumn("place", F.col("place") + F.col("before"))
    # The share of a source that each partition holds; a document that spans several is cut between them.
    share = F.col("supply") / F.lit(float(max(1, -(-total // TOKENS_PER_PARTITION))))
    ends = F.col("place") + F.col("n_tokens")
    rows = rows.withColumn("share", share).withColumn("first", F.floor(F.col("place") / F.col("share")))
    rows = rows.withColumn("part", F.explode(F.sequence("first", F.greatest("first", F.floor((ends - 1) / F.col("share"))))))
    begin = F.when(F.col("part") == F.col("first"), F.col("place")).otherwise(F.greatest("place", F.ceil(F.col("part") * F.col("share"))))
    end = F.least(ends, F.greatest("place", F.ceil((F.col("part") + 1) * F.col("share"))))
    last = F.col("part") == F.greatest("first", F.floor((ends - 1) / F.col("share")))
    rows = rows.withColumn("begin", begin).withColumn("size", F.when(last, ends).otherwise(end) - F.col("begin"))
    rows = rows.withColumn("start", F.col("begin") - F.col("place")).filter("size > 0")
    width = F.octet_length("ids") / F.col("n_tokens")
    ids = F.substring("ids", (F.col("start") * width + 1).cast("int"), (F.col("size") * width).cast("int"))
    parts = rows.select("part", "doc_id", "source", F.col("begin").alias("place"), "start", "size", "n_tokens",
                        F.when(F.col("size") == F.col("n_tokens"), F.col("ids")).otherwise(ids).alias("ids"))
    return parts.groupBy("part").applyInArrow(_fill(capacity, least), PIECES)


def document_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of every document stand in training sequences that all hold the same mixture of sources."""
    packed = pack_mixture(read_documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")
