"""Near-duplicate documents by HyperMinHash sketches.

A document is its set of word shingles. Each shingle hash falls into one of 128 registers, and a register keeps its
least hash in 16 bits: the number of leading zeros and the ten bits after them. Documents whose registers agree in one
of 32 bands are candidates, a likeness estimated from all registers (less the agreement expected by chance) sorts out
most false ones, and the rest is confirmed on the full sets.

Large groups are merged first. In each of a few rounds a document is compared with a few of other components in every
band value that it shares, and confirmed links merge components. So a group of copies costs a few comparisons a member
and round. One of the few is central: its band values are the most shared. Edited copies are often alike enough to the
text that they come from, but not to each other, and that text is central among them.

What the rounds leave is found by an exact join. Documents that still share a band value across components meet at
their rarest shingles, enough of them that no pair as alike as asked is missed, and each such pair is compared in full.
The rounds thus save comparisons, but don't decide the result.

Defined results: texts with the same set are linked without comparison; a text of fewer words than a shingle is one
shingle; a text without words is linked with nothing; rows without an id belong to components like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.batches import SpanHasher, mix, shingles, slices, utf8, words
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.tables import read_documents, text_digest, work_folder, written

SHINGLE_WORDS = 5
LIKENESS_PERCENT = 80
REGISTER_BITS = 7
MANTISSA_BITS = 10
BANDS = 32
EMPTY = 0xFFFF
MERGING_ROUNDS = 2
DRAWS = 4
MOST_BROADCAST = 100_000  # rows of 24 bytes
MEMBERS_PER_SALT = 1000
# Chance agreement of two registers over 2**-MANTISSA_BITS, for sets of equal size.
COLLISION = 0.1699


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, in order, and their text's number. Letters A-Z count as a-z."""
    data, offsets = utf8(column)
    start, end, text = words(data, offsets)
    hashes = SpanHasher(data, lower=True)(start, end)
    runs = shingles(hashes, size)
    inside = np.flatnonzero(text[: len(runs)] == text[size - 1 :]) if len(runs) else np.zeros(0, np.int64)
    found, owner = [runs[inside]], [text[inside]]
    counts = np.bincount(text, minlength=len(column))
    first = np.cumsum(counts) - counts
    for few in range(1, size):
        short = np.flatnonzero(counts == few)
        if len(short):
            found.append(mix(shingles(hashes, few)[first[short]] + np.uint64(few)))
            owner.append(short)
    value, owner = np.concatenate(found), np.concatenate(owner)
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], value[new]


def registers(owner: np.ndarray, value: np.ndarray, texts: int) -> np.ndarray:
    """HyperMinHash registers, a row for each text."""
    out = np.full((texts, 1 << REGISTER_BITS), EMPTY, np.uint16)
    at = (value >> np.uint64(64 - REGISTER_BITS)).astype(np.int64)
    least = np.ones(len(value), bool)  # hashes are sorted, so a register's least one comes first
    least[1:] = (at[1:] != at[:-1]) | (owner[1:] != owner[:-1])
    rest = (value[least] << np.uint64(REGISTER_BITS)) | np.uint64(1 << (REGISTER_BITS - 1))
    zeros = 64 - np.frexp((rest >> np.uint64(11)).astype(np.float64))[1] - 11
    after = (rest << zeros.astype(np.uint64)) << np.uint64(1)
    out[owner[least], at[least]] = (zeros << MANTISSA_BITS) | (after >> np.uint64(64 - MANTISSA_BITS)).astype(np.int64)
    return out


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            n = batch.num_rows
            owner, value = shingle_sets(batch.column("text"), size)
            count = np.bincount(owner, minlength=n).astype(np.int64)
            # Two sums over the set, whatever its order, stand for it.
            sums = []
            for salt in (1, 2):
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(value + np.uint64(salt)))])
                ends = np.cumsum(count)
                sums.append(total[ends] - total[ends - count])
            bands = registers(owner, value, n).view(np.int64)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "digest": batch.column("digest"), "n_shingles": pa.array(count),
                "set_a": pa.array(sums[0].view(np.int64)), "set_b": pa.array(sums[1].view(np.int64)),
                "bands": pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel())),
            })

    return run


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            owner, value = shingle_sets(batch.column("text"), size)
            ends = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
            sets = pa.ListArray.from_arrays(pa.array(ends), pa.array(value.view(np.int64)))
            yield pa.record_batch([batch.column("node"), sets], ["node", "items"])

    return run


def _estimates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose estimated likeness may reach the limit, allowing for four standard errors."""
    limit = LIKENESS_PERCENT / 100
    for batch in batches:
        a, b = (batch.column(c).flatten().to_numpy().view(np.uint16).reshape(-1, 1 << REGISTER_BITS) for c in ("bands_a", "bands_b"))
        used = np.maximum(((a != EMPTY) | (b != EMPTY)).sum(axis=1), 1)
        ratio = batch.column("n_a").to_numpy() / batch.column("n_b").to_numpy()
        chance = COLLISION / (1 << MANTISSA_BITS) * 4 * ratio / (1 + ratio) ** 2
        likeness = (((a == b) & (a != EMPTY)).sum(axis=1) / used - chance) / (1 - chance)
        near = pa.array(likeness >= limit - 4 * np.sqrt(limit * (1 - limit) / used))
        yield pa.record_batch([batch.column("a"), batch.column("b"), pa.array(likeness)], ["a", "b", "likeness"]).filter(near)


def _alike(n_a: Column, n_b: Column) -> Column:
    """Whether sets of these sizes can be as alike as asked."""
    return F.least(n_a, n_b) * 100 >= F.greatest(n_a, n_b) * LIKENESS_PERCENT


def _remaining_links(near: DataFrame, components: DataFrame, texts: DataFrame, size: int, folder: str) -> DataFrame:
    """All links (a, b) between different components among the documents that share a band value across components.

    Shingles that only one component has can't be shared by such a pair, so they come first in the order of shingles;
    the others follow from rare to common. The first shingle that two sets share bounds what they share by the number
    of shingles from there on, which rules out all but the rarest shingles of each set as a place to meet.
    """
    now = near.select("node", "n_shingles", "digest", "bands").join(components, "node", "left")
    now = now.withColumn("component", F.coalesce("component", "node"))
    places = now.select("node", "component", F.posexplode("bands").alias("band", "value")).filter("value != -1")
    mixed = places.groupBy(F.col("band").alias("_band"), F.col("value").alias("_value")).agg(
        F.min("component").alias("least"), F.max("component").alias("most")).filter("least != most").select("_band", "_value")
    apart = places.join(mixed, (F.col("band") == F.col("_band")) & (F.col("value") == F.col("_value"))).select("node").distinct()
    apart = written(now.drop("bands").join(apart, "node").withColumnRenamed("digest", "_digest"), folder, "apart")
    wanted = texts.select("digest", "text").join(apart.select("node", "_digest"), F.col("digest") == F.col("_digest"))
    sets = wanted.select("node", "text").dropDuplicates(["node"]).mapInArrow(_full_sets(size), "node bigint, items array<bigint>")
    sets = written(sets.join(apart.drop("_digest"), "node"), folder, "sets")

    each = sets.select("node", "component", "n_shingles", F.explode("items").alias("item"))
    shared = each.groupBy(F.col("item").alias("_item")).agg(
        F.count(F.lit(1)).alias("members"), F.min("component").alias("least"), F.max("component").alias("most"))
    shared = written(shared.filter("least != most").select("_item", "members"), folder, "shared")
    ranked = each.join(shared, F.col("item") == F.col("_item")).groupBy("node", "component", "n_shingles").agg(
        F.sort_array(F.collect_list(F.struct("members", "item"))).alias("ranked"))
    ranked = ranked.select("node", "component", "n_shingles", F.posexplode("ranked").alias("at", "one"), F.size("ranked").alias("size"))
    ranked = ranked.select("node", "component", "n_shingles", F.col("one.item").alias("item"), (F.col("size") - F.col("at")).alias("rest"))
    ranked = written(ranked.filter(F.col("rest") * 100 >= F.col("n_shingles") * LIKENESS_PERCENT), folder, "ranked")

    # Members of a shingle's largest component are met by the others only, so that a large group isn't paired with itself.
    parts = ranked.groupBy("item", "component").agg(F.count(F.lit(1)).alias("members"))
    parts = parts.groupBy(F.col("item").alias("_item")).agg(
        F.max_by("component", "members").alias("largest"), F.sum("members").alias("members"), F.count(F.lit(1)).alias("parts"))
    salts = F.ceil(F.col("members") / MEMBERS_PER_SALT).cast("int")
    parts = written(parts.filter("parts > 1").select("_item", "largest", salts.alias("salts")), folder, "parts")
    members = written(ranked.join(parts, F.col("item") == F.col("_item")).drop("_item"), folder, "members")
    one, other = (members.select(*(F.col(c).alias(f"{c}_{side}") for c in members.columns)) for side in ("a", "b"))
    one = one.filter("component_a != largest_a").withColumn("salt_a", F.explode(F.sequence(F.lit(0), F.col("salts_a") - 1)))
    other = other.withColumn("salt_b", F.pmod(F.xxhash64("node_b"), F.col("salts_b")).cast("int"))
    may = F.least("rest_a", "rest_b") * (100 + LIKENESS_PERCENT) >= (F.col("n_shingles_a") + F.col("n_shingles_b")) * LIKENESS_PERCENT
    once = (F.col("component_b") == F.col("largest_b")) | (F.col("node_a") < F.col("node_b"))
    pairs = one.join(other, (F.col("item_a") == F.col("item_b")) & (F.col("salt_a") == F.col("salt_b")) & once & may
                     & (F.col("component_a") != F.col("component_b")) & _alike(F.col("n_shingles_a"), F.col("n_shingles_b")))
    pairs = pairs.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()
    return _confirmed(written(pairs, folder, "pairs"), sets).filter("linked").select("a", "b")


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` (a, b) with ``linked``: whether their full sets are as alike as asked."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("items").alias(f"items_{side}")), side)
    both = F.size(F.array_intersect("items_a", "items_b"))
    union = F.size("items_a") + F.size("items_b") - both
    return pairs.select("a", "b", (both * 100 >= union * LIKENESS_PERCENT).alias("linked"))


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, digest (of the text), n_shingles, component and component_id, the least doc_id of all linked documents.

    ``component`` is a number of this run that tells components apart even without ids; NULL for texts without words.
    """
    folder = work_folder(docs.sparkSession, "near-duplicates")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", text_digest(F.col("text")))
    sketches = texts.select("doc_id", "digest", "text").mapInArrow(
        _sketch(size), "doc_id bigint, digest binary, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>")
    sketches = written(sketches, folder, "sketches")
    same = ["n_shingles", "set_a", "set_b"]
    sets = sketches.filter("n_shingles > 0").groupBy(*same).agg(F.min(F.struct("digest", "bands")).alias("one"))
    nodes = written(sets.select(F.monotonically_increasing_id().alias("node"), *same, "one.digest", "one.bands"), folder, "nodes")

    # Documents that share no band value have no candidates. For the others, know how central they are.
    value = F.posexplode("bands").alias("band", "value")
    places = nodes.select("node", value).filter("value != -1")
    crowds = places.groupBy(F.col("band").alias("_band"), F.col("value").alias("_value")).agg(F.count(F.lit(1)).alias("members"))
    crowds = written(crowds.filter("members > 1"), folder, "crowds")
    central = places.join(crowds, (F.col("band") == F.col("_band")) & (F.col("value") == F.col("_value")))
    central = central.groupBy(F.col("node").alias("_node")).agg(F.sum(F.log2("members")).cast("float").alias("central"))
    near = written(nodes.join(central, F.col("node") == F.col("_node")).drop("_node", "set_a", "set_b"), folder, "near")

    spark = docs.sparkSession
    components = spark.createDataFrame([], "node bigint, component bigint")
    tried = spark.createDataFrame([], "a bigint, b bigint, linked boolean")
    items = spark.createDataFrame([], "node bigint, items array<bigint>")
    for turn in range(MERGING_ROUNDS):
        at = f"{folder}/round-{turn}"
        # The first round takes each band, the later ones every other band with one further on.
        step = 2 if turn else 1
        value = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1), F.lit(step)), lambda k: F.when(
            F.get("bands", k) != -1, F.xxhash64(k, F.get("bands", k), F.get("bands", (k + turn) % BANDS))))
        places = near.select("node", "n_shingles", "central", F.explode(value).alias("value")).filter("value IS NOT NULL")
        now = places.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
        # The members with the least and the greatest draw of component stand for two components, if there are two.
        # The most central member comes with them; later rounds vary who that is.
        # Large groups merge in the first round, so the later ones can afford several draws.
        low, high, middle = [], [], []
        for k in range(DRAWS if turn else 1):
            seed = F.lit(turn * DRAWS + k)
            draw = F.struct(F.xxhash64(seed, "component").alias("draw"), F.xxhash64(seed, "node").alias("tie"), "component", "node", "n_shingles")
            low.append(F.min(draw))
            high.append(F.max(draw))
            weight = F.col("central") * (1 + F.pmod(F.xxhash64(seed, "value", "node"), F.lit(1000)) / 10_000) if turn else F.col("central")
            middle.append(F.max(F.struct(weight.cast("double").alias("weight"), "component", "node", "n_shingles")))
        chosen = now.groupBy(F.col("value").alias("_value")).agg(F.array(*low, *high).alias("chosen"), F.array(*middle).alias("middle"))
        chosen = chosen.filter(F.size(F.array_distinct(F.transform("chosen", lambda c: c["component"]))) > 1)
        few = [F.transform(c, lambda m: F.struct(m["component"].alias("component"), m["node"].alias("node"), m["n_shingles"].alias("n_shingles")))
               for c in ("chosen", "middle")]
        chosen = written(chosen.select("_value", F.array_distinct(F.concat(*few)).alias("chosen")), at, "chosen")
        others = F.filter("chosen", lambda c: (c["component"] != F.col("component")) & _alike(F.col("n_shingles"), c["n_shingles"]))
        others = F.array_distinct(F.transform(others, lambda c: c["node"]))
        pairs = now.join(chosen, F.col("value") == F.col("_value")).select("node", F.explode(others).alias("other"))
        pairs = pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
        pairs = pairs.join(tried, ["a", "b"], "left_anti")
        for side in ("a", "b"):
            own = near.select(F.col("node").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("bands").alias(f"bands_{side}"))
            pairs = pairs.join(own, side)
        pairs = written(pairs.mapInArrow(_estimates, "a bigint, b bigint, likeness double"), at, "candidates")
        best = pairs.select("a", "b")
        if not turn:  # each document's likeliest candidate; the others come up again while they stand apart
            ends = pairs.select(F.explode(F.array("a", "b")).alias("node"), F.struct("likeness", "a", "b").alias("pair"))
            best = written(ends.groupBy("node").agg(F.max("pair").alias("pair")).select("pair.a", "pair.b").distinct(), at, "pairs")
        if best.isEmpty():
            break
        asked = best.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(items, "node", "left_anti")
        asked = asked.join(near.select("node", F.col("digest").alias("_digest")), "node")
        asked = written(asked, at, "asked")
        if asked.count() <= MOST_BROADCAST:
            asked = F.broadcast(asked)
        wanted = texts.select("digest", "text").join(asked, F.col("digest") == F.col("_digest")).select("node", "text").dropDuplicates(["node"])
        items = items.unionAll(written(wanted.mapInArrow(_full_sets(size), "node bigint, items array<bigint>"), at, "items"))
        checked = written(_confirmed(best, items), at, "checked")
        tried = tried.unionAll(checked)
        if checked.filter("linked").isEmpty():
            break
        if turn + 1 < MERGING_ROUNDS:
            components = connected_components(tried.filter("linked"), at, most_rounds=2)
    links = tried.filter("linked").select("a", "b")
    components = connected_components(links, f"{folder}/drawn")
    links = links.unionAll(_remaining_links(near, components, texts, size, f"{folder}/remaining"))
    components = connected_components(links, f"{folder}/all")
    named = nodes.join(components, "node", "left").select(*(F.col(c).alias(f"_{c}") for c in same), F.coalesce("component", "node").alias("component"))
    rows = sketches.drop("bands").join(named, [F.col(c) == F.col(f"_{c}") for c in same], "left")
    rows = written(rows.select("doc_id", "digest", "n_shingles", "component"), folder, "rows")
    least = rows.filter("component IS NOT NULL").groupBy(F.col("component").alias("_component")).agg(F.min("doc_id").alias("least"))
    return rows.join(written(least, folder, "least"), F.col("component") == F.col("_component"), "left").select(
        "doc_id", "digest", "n_shingles", "component", F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("component_id"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near-duplicates by four-word shingles, and whether it is the one to keep."""
    found = near_duplicates(read_documents(spark, folder), size=4)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def without_near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each group: the one with the least id, and of equal ids the one with the least text digest."""
    found = near_duplicates(docs, size)
    alone = [F.when(F.col("component").isNull(), F.col(c)).alias(f"own_{c}") for c in ("doc_id", "digest")]
    kept = found.groupBy("component", *alone).agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest")).alias("one"))
    kept = kept.select(F.col("one.doc_id").alias("_doc_id"), F.col("one.digest").alias("_digest"))
    digest = text_digest(F.coalesce("text", F.lit("")))
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (digest == F.col("_digest"))
    return docs.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])
