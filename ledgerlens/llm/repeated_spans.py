"""Removal of long byte strings that occur more than once in a collection of texts.

Every string of ``length`` bytes that also starts anywhere else, in any text, is found exactly, whatever its position.

1. Each such string holds a *seed*: its half-length substring with the least hash. Equal strings hold equal seeds at
   equal places, so only seeds that occur twice are looked at further.
2. Occurrences of a seed with the same bytes on both sides repeat as a whole; counting settles them.
3. The others are compared by suffix order. The strings around equal seeds are aligned, and their collection-wide
   Burrows-Wheeler order is built by columns: each round takes in one symbol of every string, updates the order by a
   stable sort, and updates the length of the common part of neighbours from the round before. A neighbour with a
   common part of full length is a repeat. Columns are read in sequence, and a round costs the same for any length.

Seeds that very many different surroundings share are first dealt out by the bytes next to them, so no group that one
task sorts grows with the data.

Defined results: a null text counts as empty; texts shorter than ``length`` stay whole; of equal longer texts nothing is
left, and overlapping repeats are removed as one span.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.batches import SpanHasher, mix, slices, utf8
from ledgerlens.llm.tables import read_documents, text_digest, work_folder, written

LENGTH = 400
STRINGS_AT_ONCE = 50_000
MOST_IN_GROUP = 200_000
_NONE = 256  # the symbol beyond either end of a text; it equals nothing


def _sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """The least or greatest of each ``width`` values in a row."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = choose(values[:-step], values[step:])
        done += step
    return values


def seeds(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the seeds of all strings of ``length`` bytes begin, their text's number, and their hashes."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, np.zeros(0, np.uint64)
    size = length // 2
    hashes = SpanHasher(data).windows(size)
    least = _sliding(hashes, length - size + 1, np.minimum)
    end = np.repeat(offsets[1:], np.diff(offsets))[: len(least)]
    least[np.arange(len(least)) + length > end] = 0  # strings that would run into the next text
    pad = np.zeros(length - size, np.uint64)
    at = np.flatnonzero(_sliding(np.concatenate([pad, least, pad]), length - size + 1, np.maximum) == hashes)
    return at, np.searchsorted(offsets, at, side="right") - 1, hashes[at]


def _seed_rows(length: int):
    flank = length - length // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = utf8(batch.column("text"))
            at, text, seed = seeds(data, offsets, length)
            if not len(at):
                continue
            low = np.maximum(offsets[text], at - flank)
            high = np.minimum(offsets[text + 1], at + length)
            around = mix(SpanHasher(data)(low, high) + (at - low).astype(np.uint64))
            yield pa.record_batch({
                "seed": pa.array(seed.view(np.int64)), "around": pa.array(around.view(np.int64)),
                "digest": batch.column("digest").take(pa.array(text)), "at": pa.array((at - offsets[text]).astype(np.int32)),
                "before": pa.array((at - low).astype(np.int32)), "after": pa.array((high - at).astype(np.int32)),
            })

    return run


def _cut_strings(length: int):
    """The bytes around each wanted seed, without the seed."""
    size = length // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for text, digest, wanted in zip(*(batch.column(c).to_pylist() for c in ("text", "digest", "wanted"))):
                raw = text.encode()
                rows += [(w["seed"], digest, w["at"], w["single"], raw[w["at"] - w["before"] : w["at"]],
                          raw[w["at"] + size : w["at"] + w["after"]]) for w in wanted]
            columns = list(zip(*rows))
            types = (pa.int64(), pa.binary(), pa.int32(), pa.bool_(), pa.binary(), pa.binary())
            yield pa.record_batch([pa.array(list(c), t) for c, t in zip(columns, types)],
                                  ["key", "digest", "at", "single", "left", "right"])

    return run


def repeats_by_columns(group: np.ndarray, symbols: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For aligned strings, the first and last column that ends a run of ``width`` symbols another string also has.

    ``symbols`` has a row for each column and ``group`` numbers the groups within which strings are compared, in order.
    Strings without such a run get a last column of -1.
    """
    n = len(group)
    order, common = np.arange(n), np.zeros(n + 1, np.int32)
    first, last = np.full(n, len(symbols)), np.full(n, -1)
    for column, symbol in enumerate(symbols):
        key = group[order].astype(np.int64) * (_NONE + 1) + symbol[order]
        moved = np.argsort(key, kind="stable")
        key = key[moved]
        joined = np.flatnonzero((key[1:] == key[:-1]) & (key[1:] % (_NONE + 1) != _NONE)) + 1
        updated = np.zeros(n + 1, np.int32)
        if len(joined):
            # The common part of two strings is the least one between them in the former order, and one symbol more.
            between = np.stack([moved[joined - 1] + 1, moved[joined] + 1], axis=1).ravel()
            updated[joined] = np.minimum.reduceat(common, between)[::2] + 1
        order, common = order[moved], updated
        if column >= width - 1:
            full = common >= width
            found = order[full[:-1] | full[1:]]
            first[found] = np.minimum(first[found], column)
            last[found] = column
    return first, last


def _compare(length: int):
    flank = length - length // 2

    def spans(rows: pa.Table) -> pa.RecordBatch:
        n = len(rows)
        symbols = np.full((2 * flank, n), _NONE, np.int16)
        for name, shift in (("left", -1), ("right", 1)):
            data = rows[name].combine_chunks()
            begins = np.frombuffer(data.buffers()[1], np.int32)[data.offset : data.offset + n + 1].astype(np.int64)
            sizes = np.diff(begins)
            row = np.repeat(np.arange(n), sizes)
            place = np.arange(len(row)) - np.repeat(begins[:-1] - begins[0], sizes)
            column = place + flank if shift > 0 else place + flank - sizes[row]
            symbols[column, row] = np.frombuffer(data.buffers()[2] or b"", np.uint8)[begins[0] : begins[-1]]
        keys = rows["key"].to_numpy()
        group = np.concatenate([[0], np.cumsum(keys[1:] != keys[:-1])])
        first, last = repeats_by_columns(group, symbols, flank)
        hit = np.flatnonzero((last >= 0) & rows["single"].to_numpy())
        at = rows["at"].to_numpy()[hit].astype(np.int64)
        # A run that ends in column c begins 2 * flank - 1 - c bytes before the seed.
        start, end = at - (2 * flank - 1 - first[hit]), at - (2 * flank - 1 - last[hit]) + length
        return pa.record_batch([rows["digest"].combine_chunks().take(pa.array(hit)), pa.array(start), pa.array(end)],
                               ["digest", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= STRINGS_AT_ONCE:
                rows = pa.Table.from_batches(held)
                keys = rows["key"].to_numpy()
                whole = int(np.searchsorted(keys, keys[-1]))  # the last group may go on in the next batch
                if whole:
                    yield spans(rows.slice(0, whole))
                held = rows.slice(whole).combine_chunks().to_batches()
        if held:
            yield spans(pa.Table.from_batches(held))

    return run


def _spread(strings: DataFrame, folder: str, length: int) -> tuple[DataFrame, list[DataFrame]]:
    """Strings with groups small enough for one task, and spans already settled.

    The repeats around a seed begin 0 to ``flank`` bytes before it. A large group is halved by that distance: the
    repeats of one half share more bytes than the seed, and these become part of the group's key. With a single
    distance left, all members of a group are repeats.
    """
    flank = length - length // 2
    ready, settled, turn = None, [], 0
    strings = strings.withColumn("near", F.lit(0)).withColumn("far", F.lit(flank))
    while True:
        strings = written(strings, folder, f"strings-{turn}")
        large = strings.groupBy(F.col("key").alias("large")).count().filter(F.col("count") > MOST_IN_GROUP).select("large")
        large = written(large, folder, f"large-{turn}")
        small = strings.join(large, strings["key"] == large["large"], "left_anti")
        ready = small if ready is None else ready.unionByName(small)
        if large.isEmpty():
            return ready, settled
        strings = strings.join(large, strings["key"] == large["large"], "left_semi")
        done = strings.filter("near = far AND single")
        settled.append(done.select("digest", (F.col("at") - F.col("near")).cast("long").alias("start"),
                                   (F.col("at") - F.col("near") + length).cast("long").alias("end")))
        middle = F.floor((F.col("near") + F.col("far")) / 2).cast("int")
        halves = F.array(F.struct(F.col("near").alias("a"), middle.alias("b")), F.struct((middle + 1).alias("a"), F.col("far").alias("b")))
        strings = strings.filter("near < far").withColumn("half", F.explode(halves))
        a, b = F.col("half.a"), F.col("half.b")
        left, right = F.octet_length("left"), F.octet_length("right")
        strings = strings.filter((left >= a) & (right >= flank - b))
        shared = F.xxhash64("key", a, b, F.substring("left", left - a + 1, a), F.substring("right", F.lit(1), flank - b))
        strings = strings.withColumns({"key": shared, "near": a, "far": b}).drop("half")
        turn += 1


def repeated_spans(docs: DataFrame, length: int = LENGTH, text: str = "text") -> DataFrame:
    """For each distinct text with repeats its ``digest`` and ``spans``: sorted, disjoint (start, end) byte ranges."""
    folder = work_folder(docs.sparkSession, "repeats")
    texts = docs.select(text_digest(F.col(text)).alias("digest"), F.col(text).alias("text")).filter(F.octet_length("text") >= length)
    found = texts.mapInArrow(_seed_rows(length), "seed bigint, around bigint, digest binary, at int, before int, after int")
    twice = written(found.groupBy(F.col("seed").alias("again")).count().filter("count > 1").select("again"), folder, "twice")
    found = written(found.join(twice, F.col("seed") == F.col("again"), "left_semi"), folder, "seeds")

    kinds = found.groupBy("seed", "around").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("digest", "at", "before", "after")).alias("one"))
    kinds = written(kinds, folder, "kinds")
    equal = kinds.filter("n > 1").select(F.col("seed").alias("_seed"), F.col("around").alias("_around"))
    whole = found.filter(F.col("before") + F.col("after") >= length).join(
        equal, (F.col("seed") == F.col("_seed")) & (F.col("around") == F.col("_around")), "left_semi")
    whole = whole.select("digest", (F.col("at") - F.col("before")).cast("long").alias("start"), (F.col("at") + F.col("after")).cast("long").alias("end"))

    mixed = kinds.groupBy(F.col("seed").alias("mixed")).agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least"))
    mixed = mixed.filter("kinds > 1 AND least = 1").select("mixed")
    wanted = kinds.join(mixed, F.col("seed") == F.col("mixed"), "left_semi").select(
        F.col("one.digest").alias("_digest"), F.struct("seed", "one.at", "one.before", "one.after", (F.col("n") == 1).alias("single")).alias("w"))
    wanted = wanted.groupBy("_digest").agg(F.collect_list("w").alias("wanted"))
    strings = texts.dropDuplicates(["digest"]).join(wanted, F.col("digest") == F.col("_digest")).select("digest", "text", "wanted")
    strings = strings.mapInArrow(_cut_strings(length), "key bigint, digest binary, at int, single boolean, left binary, right binary")
    ready, settled = _spread(strings, folder, length)
    ready = ready.select("key", "digest", "at", "single", "left", "right").repartition("key").sortWithinPartitions("key")
    spans = whole.unionAll(ready.mapInArrow(_compare(length), "digest binary, start bigint, end bigint"))
    for part in settled:
        spans = spans.unionAll(part)
    return spans.distinct().groupBy("digest").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Sorted spans, with those that overlap or touch joined."""
    out: list[tuple[int, int]] = []
    for span in spans or []:
        if out and span["start"] <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], span["end"]))
        else:
            out.append((span["start"], span["end"]))
    return out


def left_over(raw: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The bytes outside of disjoint, sorted spans."""
    cuts = [0, *(x for span in spans for x in span), len(raw)]
    return b"".join(raw[a:b] for a, b in zip(cuts[::2], cuts[1::2]))


def _with_spans(docs: DataFrame, length: int) -> DataFrame:
    """``docs`` with the spans of their text as ``_spans``; null where nothing repeats."""
    spans = repeated_spans(docs, length).withColumnsRenamed({"digest": "_digest", "spans": "_spans"})
    spans = written(spans, work_folder(docs.sparkSession, "spans"), "spans")  # so that the join can split a repeated text
    return docs.join(spans, text_digest(F.col("text")) == F.col("_digest"), "left").drop("_digest")


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeats cut out of ``text``; a character that a cut would split goes, too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = [text if not spans else left_over(text.encode(), merged(spans)).decode(errors="ignore")
                     for text, spans in zip(batch.column("text").to_pylist(), batch.column("_spans").to_pylist())]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(texts, pa.string())).drop_columns(["_spans"])

    return _with_spans(docs, length).mapInArrow(run, docs.schema)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur elsewhere."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = []
            for doc_id, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "_spans"))):
                raw, cut = (text or "").encode(), merged(spans)
                rows.append((doc_id, len(raw), sum(b - a for a, b in cut), len(cut), hashlib.sha256(left_over(raw, cut)).hexdigest()))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string())
            yield pa.record_batch([pa.array(list(c), t) for c, t in zip(zip(*rows), types)],
                                  ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    docs = _with_spans(read_documents(spark, folder).select("doc_id", "text"), LENGTH)
    return docs.mapInArrow(run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
