"""Each corpus operator against a plain computation, on small tables with odd rows. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm import (fingerprints, html_extraction, mixing, near_duplicates, packing, quality_rules, repeated_spans,
                            sharding, token_counts, token_files, tokenizing)

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, digest string, spans string, copy int"


def corpus() -> list[tuple]:
    draw = random.Random(4)
    vocabulary = ["".join(draw.choices("abcdefgé", k=draw.randint(2, 8))) for _ in range(400)]

    def prose(n: int) -> str:
        return " ".join(draw.choices(vocabulary, k=n))

    shared, base = prose(90), prose(120).split()
    texts = [None, "", " \n\t", "one", "Two words", "  spaced   out \n\n lines ", "a<|endoftext|>b", shared, shared, shared.upper()]
    texts += [prose(draw.randint(3, 200)) for _ in range(25)] + [f"{prose(60)} {shared} {prose(60)}" for _ in range(5)]
    for _ in range(6):
        near = base.copy()
        near[draw.randrange(120)] = "changed"
        texts.append(" ".join(near))
    texts += [prose(6000), "x" * 3000, "the same line\n" * 60]
    rows = [(k, t, "en", None if k % 11 == 0 else f"s{k % 4}", None, "d", "s", 7) for k, t in enumerate(texts)]
    return rows + [rows[12], rows[12], (None, texts[13], None, None, None, None, None, None), (5, "another text with a taken id", "en", "s1", 1, "", "", 0)]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("nothing"))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "page_id bigint, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


@pytest.mark.parametrize("query", [
    token_counts.document_token_counts, fingerprints.document_fingerprints, near_duplicates.document_components,
    mixing.document_mix, packing.document_sequences, token_files.document_token_files, html_extraction.page_texts,
    quality_rules.document_quality, repeated_spans.document_repeats, sharding.document_shards, corpus_pipeline.run])
def test_empty_tables_give_empty_results(spark, nothing, query):
    assert query(spark, nothing).count() == 0


def tokenizer(name: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_token_counts(spark, docs, rows):
    library = tokenizer("byte_bpe_50k.json")
    expected = Counter((r[0], len((r[1] or "").encode()), len(library.encode(r[1] or "", add_special_tokens=False).ids)) for r in rows)
    for _ in range(2):  # the second run takes all counts from the cache
        found = token_counts.document_token_counts(spark, docs).collect()
        assert Counter((r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in found) == expected


def test_new_words_are_encoded_together():
    library, passed = tokenizer("byte_bpe_50k.json"), []
    texts = ["Some plain words,\nthen more  words ", None, "<|endoftext|> it's été 漢字 ", " ", "words\u0301 then", ""] + [f"word{k} an{k}" for k in range(50)]
    encoder = tokenizing.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

    class Counting:
        def encode_batch_fast(self, texts, **options):
            passed.extend(texts)
            return library.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counting()
    ids, starts = encoder.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert len(passed) <= len(texts)  # not one for each word


def test_edited_texts_and_fingerprints(spark, docs, rows):
    found = fingerprints.document_fingerprints(spark, docs).collect()
    assert len(found) == len(rows)
    single = {r[0]: r[1] or "" for r in rows if r[0] not in (5, 12, None)}
    got = {r["doc_id"]: r for r in found}
    for doc_id in range(14, 40):
        text, following = single[doc_id], single[doc_id - 1] if doc_id - 1 in single else None
        if following is not None:
            half = len(text) // 2
            assert got[doc_id]["edited_sha256"] == hashlib.sha256((text[: len(text) - half] + following[:half]).encode()).hexdigest()
    assert got[7]["fingerprint"] == got[8]["fingerprint"] and got[8]["near_next"] == 1.0
    assert all(0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1 for r in found)


def test_next_document_over_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "ROWS_PER_RANGE", 7)
    paired = fingerprints.with_next_document(spark.range(100).selectExpr("id * 3 AS doc_id", "id AS v"), ["v"]).collect()
    assert {r["v"]: r["next_v"] for r in paired} == {k: (k - 1) % 100 for k in range(100)}


def test_near_duplicate_components(spark, docs, rows):
    sets = []
    for r in rows:
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or ""))
        sets.append({tuple(words[k : k + 4]) for k in range(len(words) - 3)} or ({tuple(words)} if words else set()))
    group = list(range(len(rows)))
    for _ in group:
        for a in group:
            for b in range(len(rows)):
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                    group[a] = group[b] = min(group[a], group[b])
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in set(group)}
    expected = Counter((r[0], len(s), least[g] if s else r[0]) for r, s, g in zip(rows, sets, group))
    found = near_duplicates.document_components(spark, docs).collect()
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == expected


def test_edited_copies_linked_only_through_their_origin(spark):
    origin = [f"w{k}" for k in range(200)]
    texts = [" ".join(origin[:at] + [f"e{at}.{k}" for k in range(12)] + origin[at + 12 :]) for at in range(4, 184)]
    table = spark.createDataFrame(list(enumerate([*texts, " ".join(origin)])), "doc_id bigint, text string")
    found = near_duplicates.near_duplicates(table).collect()
    assert len(found) == 181 and {r.component_id for r in found} == {0}


def test_unlike_documents_stay_whatever_their_ids(spark):
    texts = [" ".join(f"{name}{k}" for k in range(20)) for name in "abcd"]
    rows = [(None, texts[0]), (None, texts[0] + " end"), (None, texts[1]), (None, "?"), (None, "!"), (7, texts[2]), (7, texts[3])]
    kept = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    found = Counter((r.doc_id, r.text.removesuffix(" end")) for r in kept)
    assert found == Counter([(None, texts[0]), (None, texts[1]), (None, "?"), (None, "!"), (7, texts[2]), (7, texts[3])])


def common_words() -> list[set[int]]:
    """Sets of ten words that are all common, where some differ in one word."""
    draw = random.Random(5)
    sets = [set(draw.sample(range(60), 10)) for _ in range(3000)]
    for one in sets[:150]:
        gone, new = draw.choice(sorted(one)), draw.choice(sorted(set(range(60)) - one))
        sets.append(one - {gone} | {new})
    return sets


@pytest.mark.parametrize("rounds", [near_duplicates.MERGING_ROUNDS, 0])
def test_near_copies_of_common_words_are_all_linked(spark, monkeypatch, rounds):
    monkeypatch.setattr(near_duplicates, "MERGING_ROUNDS", rounds)
    sets = common_words()
    group = list(range(len(sets)))
    has = np.zeros((len(sets), 60), np.int64)
    for k, one in enumerate(sets):
        has[k, sorted(one)] = 1
    links = np.argwhere(np.triu(has @ has.T >= 9, 1))
    for _ in range(10):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    texts = [(k, " ".join(f"w{word}" for word in sorted(one))) for k, one in enumerate(sets)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(texts, "doc_id bigint, text string"), size=1).collect()
    assert len(links) >= 150 and {r.doc_id: r.component_id for r in found} == dict(enumerate(group))


def test_mix_meets_targets_and_repeats_itself(spark, docs, rows):
    found = mixing.document_mix(spark, docs).collect()
    again = mixing.document_mix(spark, docs).collect()
    assert Counter(map(tuple, found)) == Counter(map(tuple, again)) and len(found) == len(rows)
    largest = max(r["size"] for r in found)
    for source in {r["source"] for r in found}:
        own = [r for r in found if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= largest
    assert all(r["taken"] <= 2 * r["size"] for r in found)
    targets = {r["source"]: r["target"] for r in found}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(r["size"] for r in found))


def test_packing_keeps_every_token(spark, docs, rows):
    found = packing.document_sequences(spark, docs).collect()
    library = tokenizer("byte_bpe_50k.json")
    total = sum(len(library.encode(r[1] or "", add_special_tokens=False).ids) + 1 for r in rows)
    assert sum(r["length"] for r in found) == total
    by_sequence: dict[int, list] = {}
    for r in found:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= packing.CAPACITY
    assert len(by_sequence) <= -(-total // packing.CAPACITY) + 1


def test_packed_sequences_hold_the_ids(spark, docs, rows):
    found = packing.packed_documents(spark.read.parquet(f"{docs}/documents.parquet")).collect()
    library = tokenizer("byte_bpe_50k.json")
    expected = Counter((r[0], tuple(library.encode(r[1] or "", add_special_tokens=False).ids) + (packing.END_ID,)) for r in rows)
    whole = Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in found if r.length < packing.CAPACITY and not r.piece)
    assert all(len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32 for r in found)
    assert sum(r.length for r in found) == sum(len(ids) * n for (_, ids), n in expected.items())
    assert all(whole[key] == n for key, n in expected.items() if len(key[1]) < packing.CAPACITY)


def test_lower_bound_holds():
    draw = np.random.default_rng(2)
    for _ in range(50):
        lengths = draw.integers(1, 101, draw.integers(1, 60))
        assert packing.least_sequences(lengths, 100) <= packing.best_fit(lengths, 100).max() + 1
    assert packing.least_sequences(np.array([51] * 9), 100) == 9


def test_token_files_round_trip(spark, docs, rows, tmp_path):
    path, library = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), tokenizer("word_bpe_49k.json")
    manifest = token_files.write_token_files(spark.read.parquet(f"{docs}/documents.parquet"), path, str(tmp_path / "files"))
    shards = [token_files.Shard(r["path"]) for r in manifest.collect()]
    by_key: dict = {}
    for r in rows:
        by_key.setdefault(token_files.NO_KEY if r[0] is None else r[0], []).append(tuple(library.encode(r[1] or "", add_special_tokens=False).ids) + (2,))
    for key, expected in by_key.items():
        assert sorted(tuple(ids.tolist()) for shard in shards for ids in shard.get(key)) == sorted(expected)
    assert not any(shard.get(10**6) for shard in shards)
    at = 0
    for r in sorted(token_files.read_token_files(manifest).collect(), key=lambda r: r["start"]):
        assert r["start"] == at
        at += r["n_tokens"]


def test_quality_counts(rows):
    texts = [r[1] for r in rows]
    found = quality_rules.Texts(pa.array(texts))
    for k, text in enumerate(texts):
        words = re.findall(WORD, text or "")
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {j for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for j in range(i, i + 5)}
        lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
        assert (found.n_words[k], found.word_chars[k], found.n_dup_lines[k], found.n_repeat_words[k]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))


def test_rule_order_does_not_change_the_verdict(rows):
    texts, rules = quality_rules.Texts(pa.array([r[1] for r in rows])), quality_rules.RULES
    assert ((quality_rules.failing(texts, rules) < 0) == (quality_rules.failing(texts, rules[::-1]) < 0)).all()


def repeats(texts: list[bytes], length: int) -> list[bytes]:
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        end, kept = 0, bytearray()
        for i in range(len(t)):
            if i + length <= len(t) and seen[t[i : i + length]] > 1:
                end = i + length
            if i >= end:
                kept.append(t[i])
        out.append(bytes(kept))
    return out


@pytest.mark.parametrize("most", [200_000, 2])  # the small limit deals out every group
def test_repeated_spans(spark, docs, rows, monkeypatch, most):
    monkeypatch.setattr(repeated_spans, "MOST_IN_GROUP", most)
    kept = repeats([(r[1] or "").encode() for r in rows], 400)
    expected = Counter((r[0], hashlib.sha256(k).hexdigest()) for r, k in zip(rows, kept))
    assert Counter((r["doc_id"], r["kept_sha256"]) for r in repeated_spans.document_repeats(spark, docs).collect()) == expected


def test_shards_match_the_mixture(spark, docs, rows):
    found = sharding.document_shards(spark, docs).collect()
    assert Counter(r["doc_id"] for r in found) == Counter(r[0] for r in rows)
    sizes = Counter(r["shard"] for r in found)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and len(sizes) == 16
    assert all(sorted(r["slot"] for r in found if r["shard"] == s) == list(range(n)) for s, n in sizes.items())


def test_many_tiny_sources_are_sorted_in_small_ranges(spark, monkeypatch):
    largest, ranked = [], sharding._ranked

    def watched(df, stratum, value, bucket, name):
        largest.append(df.groupBy(*stratum, bucket.alias("bucket")).count().agg(F.max("count")).first()[0])
        return ranked(df, stratum, value, bucket, name)

    monkeypatch.setattr(sharding, "ROWS_PER_RANGE", 100)
    monkeypatch.setattr(sharding, "_ranked", watched)
    sources = [f"site{k}" for k in range(2000)] + ["large"] * 301
    table = spark.createDataFrame(list(enumerate(sources)), "doc_id bigint, source string")
    found = sharding.interleave(table, shards=4).orderBy("shard", "slot").collect()
    assert largest[-1] <= 200
    assert sorted(r.doc_id for r in found) == list(range(2301))
    assert [(r.shard, r.slot) for r in found] == [(k, at) for k in range(4) for at in range(-(-(k + 1) * 2301 // 4) - -(-k * 2301 // 4))]
    large = [k for k, r in enumerate(found) if r.source == "large"]
    assert large[:150] == list(range(150)) and large[-150:] == list(range(2151, 2301))


def test_page_texts(spark, tmp_path):
    story = "This paragraph is long enough to be read as running text, and it goes on for a while, as stories do. " * 2
    page = ("<html><head><title>T</title><script>var p='</p>';</script></head><body><nav><ul><li><a href=/>Home</a><li><a>News</a></ul></nav>"
            f"<article><h1>A &amp; B</h1><p>{story}<p>Short <b>bo</b>ld.<br>End.<div class=comments><p>{story}</div></article><div class=ad>Buy</div>"
            "<footer>&copy; us</footer>")
    rows = [(k, "u", page) for k in range(30)] + [(30, None, None), (31, "u", ""), (32, "u", page.replace("article>", "main>"))]
    spark.createDataFrame(rows, "page_id bigint, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r["page_id"]: r["text"] for r in html_extraction.page_texts(spark, str(tmp_path)).collect()}
    assert found[0] == found[32] == " ".join(f"A & B {story} Short bold. End.".split())
    assert found[30] == found[31] == ""


def test_pipeline_stages_keep_the_columns(spark, docs):
    frame = spark.read.parquet(f"{docs}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        frame = stage(spark, frame, docs)
        assert frame.columns == [c.split()[0] for c in SCHEMA.split(", ")], name
    kept = frame.filter(F.col("text").isNotNull())
    assert kept.count() > 0
