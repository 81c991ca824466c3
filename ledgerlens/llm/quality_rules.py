"""Quality rules as a short-circuit cascade.

A document is kept when it passes every rule. What each rule costs and how much it rejects is measured on a sample of
documents, and rules then run in order of rejections per second: most bad documents meet only the cheapest rule that
catches them. The order changes the cost, never the verdict.

Defined results: a null or empty text has no words and is rejected; rules see whole texts.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.batches import SpanHasher, shingles, slices, utf8, words
from ledgerlens.llm.tables import read_documents

SAMPLE_ROWS = 2000
WINDOW_WORDS = 5
SYMBOLS = b"#*$%&|<>"


class Texts:
    """Features of a slice of texts, each computed when a rule first asks for it."""

    def __init__(self, column: pa.Array):
        self.column = column
        self.data, self.offsets = utf8(column)

    def __len__(self) -> int:
        return len(self.column)

    def only(self, wanted: np.ndarray) -> Texts:
        return self if wanted.all() else Texts(self.column.filter(pa.array(wanted)))

    def _per_text(self, flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]

    def _repeats(self, text: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each value, whether its text has it twice or more, and whether it has come before there."""
        order = np.lexsort((value, text))
        same = (text[order][1:] == text[order][:-1]) & (value[order][1:] == value[order][:-1])
        twice, later = np.zeros(len(text), bool), np.zeros(len(text), bool)
        later[order[1:]] = same
        twice[order[1:]] = same
        twice[order[:-1]] |= same
        return twice, later

    @cached_property
    def _hashes(self) -> SpanHasher:
        return SpanHasher(self.data)

    @cached_property
    def _words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return words(self.data, self.offsets)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.bincount(self._words[2], minlength=len(self)).astype(np.int64)

    @cached_property
    def word_chars(self) -> np.ndarray:
        space = (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))
        return self._per_text(~space & ((self.data & 0xC0) != 0x80))

    @cached_property
    def n_symbols(self) -> np.ndarray:
        known = np.zeros(256, bool)
        known[list(SYMBOLS)] = True
        return self._per_text(known[self.data])

    @cached_property
    def n_lines(self) -> np.ndarray:
        return self._per_text(self.data == 0x0A) + 1

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Lines with a word that equal an earlier line."""
        breaks = np.flatnonzero(self.data == 0x0A)
        start = np.union1d(self.offsets[:-1][np.diff(self.offsets) > 0], breaks + 1)
        start = start[start < len(self.data)]
        text = np.searchsorted(self.offsets, start, side="right") - 1
        next_break = np.append(breaks, len(self.data))[np.searchsorted(breaks, start)]
        end = np.minimum(next_break, self.offsets[text + 1])
        word_start = self._words[0]
        filled = np.searchsorted(word_start, end) > np.searchsorted(word_start, start)
        start, end, text = start[filled], end[filled], text[filled]
        _, later = self._repeats(text, self._hashes(start, end))
        return np.bincount(text[later], minlength=len(self)).astype(np.int64)

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words in windows of five that the text has twice or more."""
        start, end, text = self._words
        windows = shingles(self._hashes(start, end), WINDOW_WORDS)
        inside = np.flatnonzero(text[: len(windows)] == text[WINDOW_WORDS - 1 :]) if len(windows) else np.zeros(0, int)
        twice, _ = self._repeats(text[inside], windows[inside])
        edges = np.zeros(len(start) + 1, np.int64)
        edges[inside[twice]] += 1
        np.add.at(edges, inside[twice] + WINDOW_WORDS, -1)
        return np.bincount(text[np.cumsum(edges[:-1]) > 0], minlength=len(self)).astype(np.int64)


@dataclass(frozen=True)
class Rule:
    """``fails`` tells which texts of a slice break the rule."""

    name: str
    fails: Callable[[Texts], np.ndarray]


BASE_RULES = (
    Rule("few_words", lambda t: t.n_words < 10),
    Rule("repeated_words", lambda t: 100 * t.n_repeat_words > 20 * t.n_words),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda t: 10 * t.n_symbols > 3 * t.n_words),
    Rule("repeated_lines", lambda t: (t.n_dup_lines > 3) & (10 * t.n_dup_lines > 3 * t.n_lines)),
    Rule("word_length", lambda t: (t.word_chars < 2 * t.n_words) | (t.word_chars > 15 * t.n_words)),
)


def measured_order(docs: DataFrame, rules: tuple[Rule, ...] = RULES, rows: int = SAMPLE_ROWS) -> tuple[Rule, ...]:
    """``rules`` by rejections per second, the best first, as measured on about ``rows`` documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            for k, rule in enumerate(rules):
                began = time.perf_counter()
                failed = int(rule.fails(Texts(batch.column("text"))).sum())
                yield pa.record_batch({"rule": pa.array([k], pa.int32()), "failed": pa.array([failed], pa.int64()),
                                       "seconds": pa.array([time.perf_counter() - began], pa.float64())})

    total = docs.count()
    sample = docs.select("text").sample(min(1.0, rows / max(1, total)), seed=5)
    found = sample.mapInArrow(run, "rule int, failed bigint, seconds double").groupBy("rule").agg(
        (F.sum("failed") / F.sum("seconds")).alias("worth"))
    worth = {r["rule"]: r["worth"] for r in found.collect()}  # one row for each rule
    return tuple(rules[k] for k in sorted(range(len(rules)), key=lambda k: (-worth.get(k, 0.0), k)))


def failing(texts: Texts, rules: tuple[Rule, ...]) -> np.ndarray:
    """For each text the number of the first rule in order that it breaks, or -1.

    Features already computed serve the later rules, too. Once less than half of the texts are left, the later rules
    see only those.
    """
    verdict, rows, left = np.full(len(texts), -1), np.arange(len(texts)), np.ones(len(texts), bool)
    for k, rule in enumerate(rules):
        if 2 * left.sum() < len(rows):
            rows, texts = rows[left], texts.only(left)
            left = np.ones(len(rows), bool)
        if len(rows):
            failed = rule.fails(texts) & left
            verdict[rows[failed]] = k
            left &= ~failed
    return verdict


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass every rule, with their columns."""
    ordered = measured_order(docs, rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(failing(Texts(batch.column("text")), ordered) < 0))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the rules keep it."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    ordered = measured_order(docs)
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = Texts(batch.column("text"))
            first = failing(texts, ordered)
            base = np.any([rule.fails(texts) for rule in BASE_RULES], axis=0)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), **{c: pa.array(getattr(texts, c)) for c in counts},
                "base_failed": pa.array(base), "kept": pa.array(first < 0),
                "rule": pa.array([None if k < 0 else ordered[k].name for k in first], pa.string()),
            })

    schema = f"doc_id bigint, {', '.join(f'{c} bigint' for c in counts)}, base_failed boolean, kept boolean, rule string"
    return docs.mapInArrow(run, schema)
