"""Passages that repeat themselves back to back: every run of words with a period, found by internal pattern matching.

A run is a stretch of consecutive words in which words one period apart are identical, at least ``REPEATS`` periods
long, that neither neighbour extends. A run of period q holds a whole aligned block whose length is the greatest power
of two up to q, and that block occurs again q words further on. So for every dyadic block length:

* a block asks for its occurrences in the next window of its own length: a range successor query, answered by a wavelet
  matrix over the part of the suffix array that begins with the block;
* up to two occurrences are candidate periods themselves. More of them form an arithmetic progression, which holds one
  candidate: how far apart the two ends lie at which the progression's own repetition breaks;
* each candidate is extended to both sides through the ranks of dyadic blocks, which also tell equal stretches apart.

Texts are independent rows, so the work needs no shuffle. Everything is bounded by the longest text.

Defined results: null, empty and blank texts have no words and no runs; repeated rows each get their own result; extra
columns pass through, and an own result column replaces one of the same name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.batches import WHITE, slices, utf8, words

REPEATS = 4
LEAST_WORDS = 6
RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType(), False) for name in ("start", "length", "period")]), False)


class WaveletMatrix:
    """Order statistics of any range of an array of non-negative integers, for many queries at once."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(values.max(initial=0)).bit_length())
        self.zeros, self.split = [], []
        for bit in range(self.bits - 1, -1, -1):
            one = (values >> bit & 1).astype(bool)
            self.zeros.append(np.concatenate([[0], np.cumsum(~one)]).astype(np.int32))
            self.split.append(int(self.zeros[-1][-1]))
            values = np.concatenate([values[~one], values[one]])

    def below(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many values in ``[low, high)`` lie below ``bound``."""
        count = np.where(bound >> self.bits > 0, high - low, 0)
        for level, (zeros, split) in enumerate(zip(self.zeros, self.split)):
            one = (bound >> (self.bits - 1 - level) & 1).astype(bool)
            a, b = zeros[low], zeros[high]
            count = count + np.where(one & (bound >> self.bits == 0), b - a, 0)
            low, high = np.where(one, split + low - a, a), np.where(one, split + high - b, b)
        return count

    def smallest(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value of each 0-based ``rank`` among the values in ``[low, high)``, which must have that many."""
        found = np.zeros(len(low), np.int64)
        for level, (zeros, split) in enumerate(zip(self.zeros, self.split)):
            a, b = zeros[low], zeros[high]
            one = rank >= b - a
            found = found << 1 | one
            rank = np.where(one, rank - (b - a), rank)
            low, high = np.where(one, split + low - a, a), np.where(one, split + high - b, b)
        return found


class BlockRanks:
    """The suffix array of many word sequences, and which blocks of 1, 2, 4, ... words are equal.

    ``levels[k][i]`` is where the suffixes that share their first 2**k words with suffix ``i`` begin in ``order``.
    Sequences never match each other.
    """

    def __init__(self, word: np.ndarray, sequence: np.ndarray):
        n = len(word)
        ends = np.searchsorted(sequence, sequence, side="right")
        key = sequence * (int(word.max(initial=0)) + 1) + word
        self.order = np.argsort(key, kind="stable")
        self.levels = [self._starts(key[self.order], np.arange(n), self.order, np.zeros(n, np.int32))]
        width = 1
        while True:
            ranks = self.levels[-1]
            size = np.bincount(ranks, minlength=n)
            slots = np.flatnonzero(size[ranks[self.order]] > 1)
            if not len(slots):
                break
            some = self.order[slots]
            after = some + width
            inside = after < ends[some]
            key = ranks[some].astype(np.int64) * (n + 1) + np.where(inside, ranks[np.minimum(after, n - 1)] + 1, 0)
            by = np.argsort(key, kind="stable")
            self.order[slots] = some[by]
            self.levels.append(self._starts(key[by], slots, some[by], ranks.copy()))
            width *= 2

    @staticmethod
    def _starts(key: np.ndarray, slots: np.ndarray, suffixes: np.ndarray, out: np.ndarray) -> np.ndarray:
        """Write into ``out`` the first slot of each group of equal, neighbouring keys."""
        first = np.ones(len(key), bool)
        first[1:] = key[1:] != key[:-1]
        out[suffixes] = slots[first][np.cumsum(first) - 1]
        return out

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from positions ``a`` and ``b`` on are equal."""
        done, n = np.zeros(len(a), np.int64), len(self.order)
        for k in range(len(self.levels) - 1, -1, -1):
            x, y, ranks = a + done, b + done, self.levels[k]
            inside = np.maximum(x, y) < n
            done += np.where(inside & (ranks[np.minimum(x, n - 1)] == ranks[np.minimum(y, n - 1)]), 1 << k, 0)
        return done

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words just before positions ``a`` and ``b`` are equal."""
        done = np.zeros(len(a), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            x, y, ranks = a - done - (1 << k), b - done - (1 << k), self.levels[k]
            inside = np.minimum(x, y) >= 0
            done += np.where(inside & (ranks[np.maximum(x, 0)] == ranks[np.maximum(y, 0)]), 1 << k, 0)
        return done


def find_runs(word: np.ndarray, sequence: np.ndarray, repeats: int = REPEATS, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and smallest period of every run, by first word and period.

    ``word`` numbers the words of all sequences end to end, and ``sequence`` (ascending) tells which one each is in.
    ``repeats`` must be 4 or more, so that each run holds an aligned block and its next occurrence.
    """
    none = np.empty(0, np.int64)
    if not len(word):
        return none, none, none
    ranks = BlockRanks(word, sequence)
    # The window of a single word is the next word.
    b = np.flatnonzero(ranks.levels[0][1:] == ranks.levels[0][:-1])
    n, at, by = len(word), [b], [np.ones(len(b), np.int64)]
    for k, rank in enumerate(ranks.levels[1:], 1):
        block = 1 << k
        size = np.bincount(rank, minlength=n)
        if k == 1:
            # Only suffixes whose first two words occur again can answer; ``place`` is their order among themselves.
            answers = size[rank[ranks.order]] > 1
            matrix = WaveletMatrix(ranks.order[answers])
            place = np.concatenate([[0], np.cumsum(answers)])
        b = np.arange(0, n, block)
        b = b[size[rank[b]] > 1]
        low = rank[b].astype(np.int64)
        low, high = place[low], place[low + size[low]]
        before, until = matrix.below(low, high, b + block), matrix.below(low, high, b + 2 * block)
        hit = until > before
        b, low, high, before, until = (x[hit] for x in (b, low, high, before, until))
        first, last = matrix.smallest(low, high, before), matrix.smallest(low, high, until - 1)
        at += [b, b]
        by += [first - b, last - b]
        many = until - before > 2
        b, first, last = b[many], first[many], last[many]
        step = matrix.smallest(low[many], high[many], before[many] + 1) - first
        at.append(b)
        by.append(last + ranks.common(last, last + step) - b - ranks.common(b, b + step))
    at, by = np.concatenate(at), np.concatenate(by)
    at, by = at[by > 0], by[by > 0]
    start = at - ranks.common_before(at, at + by)
    length = at + by + ranks.common(at, at + by) - start
    long = length >= np.maximum(least, repeats * by)
    start, length, by = start[long], length[long], by[long]
    # A stretch is also found with multiples of its period.
    order = np.lexsort((by, length, start))
    start, length, by = start[order], length[order], by[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, by = start[new], length[new], by[new]
    order = np.lexsort((by, start))
    return start[order], length[order], by[order]


def _joined(letters: np.ndarray, size: np.ndarray, text: np.ndarray, texts: int) -> pa.Array:
    """For each text its words, joined by one space; ``letters`` spells all words, ``size`` bytes each, end to end."""
    last = np.ones(len(text), bool)
    last[:-1] = text[1:] != text[:-1]
    to = np.cumsum(size + ~last)
    out = np.full(int(to[-1]) if len(to) else 0, 0x20, np.uint8)
    filled = np.ones(len(out), bool)
    filled[to[~last] - 1] = False
    out[filled] = letters
    offsets = np.concatenate([[0], to])[np.searchsorted(text, np.arange(texts + 1))]
    return pa.LargeStringArray.from_buffers(texts, pa.py_buffer(offsets), pa.py_buffer(out)).cast(pa.string())


def text_runs(column: pa.Array, repeats: int = REPEATS, least: int = LEAST_WORDS) -> tuple[pa.Array, pa.Array]:
    """The runs of every text, and the text with only the first period of each run, words joined by one space."""
    data, offsets = utf8(column)
    start, end, text = words(data, offsets)
    size = end - start
    letters = data[~WHITE[data]]
    spelled = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
    word = pa.BinaryArray.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(spelled), pa.py_buffer(letters)])
    number = word.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    first, length, period = find_runs(number, text, repeats, least)
    covered = np.zeros(len(start) + 1, np.int64)
    np.add.at(covered, first + period, 1)
    np.subtract.at(covered, first + length, 1)
    kept = np.cumsum(covered[:-1]) == 0
    owner = text[first]
    begins = np.searchsorted(text, np.arange(len(column)))
    runs = pa.StructArray.from_arrays([pa.array(first - begins[owner]), pa.array(length), pa.array(period)], ["start", "length", "period"])
    bounds = np.searchsorted(owner, np.arange(len(column) + 1)).astype(np.int32)
    kept_letters = letters if kept.all() else letters[np.repeat(kept, size)]
    return pa.ListArray.from_arrays(pa.array(bounds), runs), _joined(kept_letters, size[kept], text[kept], len(column))


def with_runs(docs: DataFrame, text: str = "text", repeats: int = REPEATS, least: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with ``runs`` (start, length, period, counted in words) and ``collapsed``, the text without repetition."""
    docs = docs.drop("runs", "collapsed")
    schema = T.StructType([*docs.schema.fields, T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            runs, collapsed = text_runs(batch.column(text), repeats, least)
            yield pa.RecordBatch.from_arrays([*batch.columns, runs, collapsed], [*batch.schema.names, "runs", "collapsed"])

    return docs.mapInArrow(run, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): its number of runs, the most repetitive one, and digests of runs and collapsed text.

    The most repetitive run has the greatest length over period; the first one, then the shortest period, breaks ties.
    """
    def rank(r):
        return F.struct((r["length"] / r["period"]).alias("ratio"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))

    found = with_runs(docs.select("doc_id", "text")).withColumn("best", F.array_max(F.transform("runs", rank)))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    length, period = F.col("best.length"), -F.col("best.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), length.alias("length"),
        period.alias("period"), F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
