"""Mixture-controlled packing: every token once, no padding, and every window near the corpus's mixture."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import mixture_packing
from ledgerlens.llm.mixture_packing import pack_mixture, sequence_lengths, take_turns

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_turns_spend_every_queue_and_keep_near_the_targets():
    supply = np.array([50_000, 9_000, 300, 70_000, 1, 20_000])
    lengths = sequence_lengths(int(supply.sum()), 2048)
    assert sum(lengths) == supply.sum() and all(n == 2048 or n & (n - 1) == 0 for n in lengths)
    turns = take_turns(supply, lengths)
    filled = np.zeros(len(lengths), int)
    taken = np.zeros(len(supply), int)
    done = 0
    for queue, first, size, sequence, offset in turns.tolist():
        assert first == taken[queue] and offset == filled[sequence]
        taken[queue] += size
        filled[sequence] += size
        done += size
        if filled[sequence] == lengths[sequence] == 2048:
            assert np.abs(taken - supply / supply.sum() * done).max() <= 2 * mixture_packing.LEAST_TURN
    assert filled.tolist() == lengths and taken.tolist() == supply.tolist()


@pytest.mark.parametrize("tokens", [4_000_000, 3_000])
def test_every_token_lies_in_one_piece(spark, monkeypatch, tokens):
    monkeypatch.setattr(mixture_packing, "TOKENS_PER_PARTITION", tokens)
    rng = random.Random(3)
    # Invented texts; the first one is longer than several partitions, and some rows repeat.
    rows = [(0, "hot", "one two " * 9000), (1, None, None), (1, None, None), (2, "small", "")]
    rows += [(k % 150, rng.choice(["hot", "hot", "b", None]), " ".join(rng.choices(["alpha", "é", "x1", "\n"], k=rng.randrange(300)))) for k in range(3, 200)]
    docs = spark.createDataFrame([(*row, 7) for row in rows], "doc_id bigint, source string, text string, start int").repartition(3)
    found = pack_mixture(docs, TOKENIZER, end_id=1).collect()
    plain = Tokenizer.from_file(TOKENIZER)
    expected = Counter((doc_id, source, *plain.encode(text or "", add_special_tokens=False).ids, 1) for doc_id, source, text in rows)
    whole, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        whole[r.doc_id, r.source, r.doc_tokens].append((r.start, ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sum(r.length for r in found) == sum((len(key) - 2) * n for key, n in expected.items())
    for (doc_id, source, *ids), n in expected.items():
        if n == 1 and sum(k[:2] == (doc_id, source) and len(k) == len(ids) + 2 for k in expected) == 1:
            pieces = sorted(whole[doc_id, source, len(ids)])
            assert [x for _, piece in pieces for x in piece] == ids
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end == 2048 or end & (end - 1) == 0


def test_empty_table(spark):
    assert pack_mixture(spark.createDataFrame([], "doc_id bigint, source string, text string"), TOKENIZER).collect() == []
