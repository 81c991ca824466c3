"""Periodic runs against a brute-force search over every start and period."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from ledgerlens.llm.periodic_runs import text_runs, with_runs


def brute_force(words, repeats=4, least=6):
    """Every maximal stretch with a period, under its smallest period."""
    found = {}
    for q in range(1, len(words) // repeats + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(least, repeats * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((i, length, q) for (i, length), q in found.items())


def collapse(words, runs):
    gone = {k for i, length, q in runs for k in range(i + q, i + length)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


def sample(rng):
    words = [rng.choice("ab" if rng.random() < 0.5 else "abcdé") for _ in range(rng.randrange(40))]
    for _ in range(rng.randrange(4)):
        unit = [rng.choice("abc") for _ in range(rng.randrange(1, 12))]
        words += (unit * 9)[: rng.randrange(1, 9 * len(unit) + 1)] + [rng.choice("abc")] * rng.randrange(3)
    return words


def test_runs_equal_a_brute_force_search():
    rng = random.Random(5)
    lists = [sample(rng) for _ in range(1500)] + [["a"] * k for k in range(12)] + [["a", "b"] * 400, (["a"] * 14 + ["b"]) * 6]
    gaps = [" ", "\n", "\t  ", "\r\n"]
    texts = ["".join(rng.choice(gaps) + w for w in words) + rng.choice(["", " "]) for words in lists]
    for k in (1, 7, 500):
        runs, collapsed = [], []
        for i in range(0, len(texts), k if k > 1 else 1):
            if k == 1 and i >= 200:
                break
            found = text_runs(pa.array(texts[i : i + k]))
            runs += found[0].to_pylist()
            collapsed += found[1].to_pylist()
        for words, found, text in zip(lists, runs, collapsed):
            expected = brute_force(words)
            assert [(r["start"], r["length"], r["period"]) for r in found] == expected
            assert text == collapse(words, expected)


def test_odd_rows_and_clashing_columns(spark):
    long = "x y z " * 60_000
    rows = [(1, None, 5), (1, "", 5), (2, " \n ", 5), (3, "a " * 6, 5), (3, "a " * 6, 5), (4, long, None), (None, "b b b b b", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs int")
    found = with_runs(docs).collect()
    assert with_runs(docs).columns == ["doc_id", "text", "runs", "collapsed"]
    assert [[tuple(r) for r in row.runs] for row in found] == [[], [], [], [(0, 6, 1)], [(0, 6, 1)], [(0, 180_000, 3)], []]
    assert [row.collapsed for row in found] == ["", "", "", "a", "a", "x y z", "b b b b b"]
    assert with_runs(docs.limit(0)).collect() == []


@pytest.mark.parametrize("repeats, expected", [(4, [{"start": 1, "length": 16, "period": 4}]), (5, [])])
def test_a_run_needs_enough_repeats(repeats, expected):
    assert text_runs(pa.array(["e" + " a b c d" * 4]), repeats)[0].to_pylist() == [expected]
