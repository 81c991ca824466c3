"""Alignment of two tokenizers against a plain token-by-token version."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerlens.llm import alignment
from ledgerlens.llm.alignment import Aligner, aligned, byte_of_character, with_pair_scores
from ledgerlens.llm.tables import written

FIRST = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SECOND = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = ["the", "B", " ", "  ", "\n", "\t", "é", "漢字", "😀", " ", "　", "́", "<|endoftext|>", "<s>", "12", "'s", ".", "​", "ß", "\x00", "ﬁ", " word", " a"]


def plain_version(texts):
    """Token ids and the bytes where each token ends, straight from the libraries; None where they don't spell the text."""
    a, b, of = Tokenizer.from_file(FIRST), SentencePieceProcessor(model_file=SECOND), byte_of_character()
    a.encode_special_tokens = True
    out = []
    for text in texts:
        if not text:
            out.append(None)
            continue
        x = a.encode(" " + text, add_special_tokens=False)
        y = b.encode(text)
        kinds = ([(i, bytes(of[c] for c in t)) for i, t in zip(x.ids, x.tokens)],
                 [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in y])
        if any(b"".join(s for _, s in kind) != (" " + text).encode() for kind in kinds):
            out.append(None)
            continue
        spans = []
        for kind in kinds:
            at, row = 0, []
            for i, s in kind:
                row.append((i, at, at + len(s)))
                at += len(s)
            spans.append(row)
        out.append(spans)
    return out


def summary(spans):
    if spans is None:
        return (0, 0, 0, 0), "", []
    a, b = spans
    ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
    groups, begin = [], 0
    for end in ends:
        groups.append("|".join(",".join(str(i) for i, s, e in kind if begin < e <= end) for kind in spans))
        begin = end
    links, j = [], 0
    for i, s, e in a:
        while b[j][2] <= s:
            j += 1
        links += [(i, x) for x, t, u in b[j : j + e - s + 1] if t < e and s < u]
    return (len(a), len(b), len(ends), len(links)), ";".join(groups), links


def samples(n):
    rng = random.Random(11)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randrange(1, 12))) for _ in range(n)]
    return texts + [None, "", " ", "x ▁y", "▁", "word " * 300, "naïve 漢 " * 50]


def test_alignment_equals_a_plain_version():
    texts = samples(4000)
    counts, groups, links = Aligner(FIRST, SECOND).align(pa.array([" " + t if t else None for t in texts]))
    for k, spans in enumerate(plain_version(texts)):
        expected, text, pairs = summary(spans)
        assert tuple(counts[k].tolist()) == expected, texts[k]
        assert groups[k].as_py() == text, texts[k]
        raw = links[k].as_py()
        assert [(int.from_bytes(raw[i + 2 : i + 4], "little"), int.from_bytes(raw[i : i + 2], "little")) for i in range(0, len(raw), 4)] == pairs


@pytest.mark.parametrize("block", [4_000_000, 50])
def test_pair_scores_over_all_rows(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(alignment, "PAIRS_PER_BLOCK", block)
    texts = samples(150) + ["word word", "word word"]
    docs = spark.createDataFrame([(k // 2, t, 1) for k, t in enumerate(texts)], "doc_id bigint, text string, links int").repartition(3)
    rows = written(aligned(docs, FIRST, SECOND), str(tmp_path), "rows")
    found = Counter((r.doc_id, r.n_links, hashlib.sha256(r.groups.encode()).hexdigest(), r.n_best, r.count_sum) for r in with_pair_scores(rows, str(tmp_path)).collect())
    results = [summary(spans) for spans in plain_version(texts)]
    counts = Counter(pair for _, _, pairs in results for pair in pairs)
    most = {}
    for (_, second), n in counts.items():
        most[second] = max(n, most.get(second, 0))
    expected = Counter((k // 2, sizes[3], hashlib.sha256(text.encode()).hexdigest(), sum(counts[p] == most[p[1]] for p in pairs), sum(counts[p] for p in pairs))
                       for k, (sizes, text, pairs) in enumerate(results))
    assert found == expected


def test_a_table_without_tokens(spark, tmp_path):
    rows = written(aligned(spark.createDataFrame([(1, None), (2, "")], "doc_id bigint, text string"), FIRST, SECOND), str(tmp_path), "rows")
    assert sorted((r.doc_id, r.n_a, r.n_best, r.count_sum) for r in with_pair_scores(rows, str(tmp_path)).collect()) == [(1, 0, 0, 0), (2, 0, 0, 0)]
