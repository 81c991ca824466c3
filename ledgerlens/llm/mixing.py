"""Mixing sources to target weights by pivotal dependent rounding.

A source's target over its size is the number of copies that each of its documents should have on average, which is
rarely whole. Each document keeps the whole part and enters the rest as a fraction. Fractions are paired within their
source: words move at random from one document to the other until one of the two fractions is 0 or 1, so the words
taken stay the same. What remains of each group of documents is paired again in the next layer of a reduction tree,
and one last fraction a source is rounded by a draw. The mix misses a target by less than one document.

Defined results: a null text has no words, and documents without words are never taken; rows without a source form a
source of their own, last in order; repeated rows are treated one by one. Reruns with the same seed agree. Every step
is a built-in Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import numbered, read_documents, work_folder, written

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
FAN_IN_BITS = 6


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most: int = MOST_COPIES) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``: ``share`` of all words, dealt by weight.

    Weights repeat over the sources in code point order. A target stops at ``most`` times its source's size, and the
    excess goes to the others by weight; so every target is the lesser of that cap and a common level times its weight.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    s = sizes.withColumn("weight", F.get(F.lit(list(weights)), turn).cast("double"))
    s = s.withColumn("full_at", most * F.col("source_size") / F.col("weight"))
    fill = Window.orderBy("full_at", F.asc_nulls_last("source"))
    everyone = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    capped = F.coalesce(F.sum("source_size").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * most
    open_weight = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    s = s.withColumn("level", (share * F.sum("source_size").over(everyone) - capped) / open_weight)
    level = F.coalesce(F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everyone)["level"],
                       F.max("full_at").over(everyone))
    target = F.least(most * F.col("source_size"), level * F.col("weight"))
    return s.select("source", "source_size", target.cast("double").alias("target"))


def _draw(*seeds: Column) -> Column:
    """A number from 0 to 1 that depends on the seeds only."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / F.lit(float(1 << 53))


def _pair(state: Column, b: Column) -> Column:
    """Move words between the held document and ``b`` until the fraction of one is whole; keep the other one."""
    a = state["held"]
    a_has, b_has = a["part"] * a["size"], b["part"] * b["size"]
    a_room, b_room = a["size"] - a_has, b["size"] - b_has
    gain, loss = F.least(a_room, b_has), F.least(a_has, b_room)
    gains = _draw(a["tie"], b["tie"]) * (gain + loss) < loss

    def set_part(x: Column, part: Column | float) -> Column:
        return F.struct(x["tie"].alias("tie"), x["size"].alias("size"), F.lit(part).cast("double").alias("part"))

    def outcome(whole: Column, rest: Column) -> Column:
        return F.struct(rest.alias("held"), F.concat(state["done"], F.array(whole)).alias("done"))

    return (
        F.when(a.isNull(), F.struct(b.alias("held"), state["done"].alias("done")))
        .when(gains & (a_room <= b_has), outcome(set_part(a, 1.0), set_part(b, (b_has - a_room) / b["size"])))
        .when(gains, outcome(set_part(b, 0.0), set_part(a, (a_has + b_has) / a["size"])))
        .when(a_has <= b_room, outcome(set_part(a, 0.0), set_part(b, (b_has + a_has) / b["size"])))
        .otherwise(outcome(set_part(b, 1.0), set_part(a, (a_has - b_room) / a["size"])))
    )


def round_fractions(rows: DataFrame, folder: str) -> DataFrame:
    """Whole ``part`` (0 or 1) for rows (source, tie, size, part), with the words of each source kept.

    ``tie`` is a random 64-bit number that tells rows apart. Layers of the tree are written to the shared ``folder``.
    """
    unit = "struct<tie:bigint,size:bigint,part:double>"
    bits = max(0, (rows.count() >> FAN_IN_BITS).bit_length())
    node = F.shiftrightunsigned("tie", 64 - bits) if bits else F.lit(0).cast("long")
    layer = rows.select("source", node.alias("node"), F.struct("tie", "size", "part").alias("unit"))
    rounded, depth = [], 0
    while True:
        start = F.struct(F.lit(None).cast(unit).alias("held"), F.array().cast(f"array<{unit}>").alias("done"))
        folded = layer.groupBy("source", "node").agg(F.sort_array(F.collect_list("unit")).alias("units"))
        folded = written(folded.select("source", "node", F.aggregate("units", start, _pair).alias("end")), folder, f"layer-{depth}")
        rounded.append(folded.select("source", F.explode("end.done").alias("unit")))
        if bits <= 0:
            break
        bits, depth = bits - FAN_IN_BITS, depth + 1
        node = F.shiftrightunsigned("node", FAN_IN_BITS) if bits > 0 else F.lit(0).cast("long")
        layer = folded.select("source", node.alias("node"), F.col("end.held").alias("unit"))
    last = folded.select("source", F.col("end.held").alias("unit"))
    drawn = (_draw(F.col("unit.tie"), F.lit(1)) < F.col("unit.part")).cast("double")
    last = last.select("source", F.struct("unit.tie", "unit.size", drawn.alias("part")).alias("unit"))
    for part in rounded:
        last = last.unionAll(part)
    return last.select("source", "unit.tie", "unit.part")


def mix(rows: DataFrame, seed: int = 29) -> DataFrame:
    """``rows`` (source, size and other small columns) with source_size, target and ``copies``, 0 to 2 of each row."""
    folder = work_folder(rows.sparkSession, "mix")
    rows = numbered(rows)
    rows = written(rows.withColumn("tie", F.xxhash64(F.lit(seed), *rows.columns)), folder, "rows")
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = written(targets, folder, "targets").withColumnRenamed("source", "_source")
    rows = rows.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    wanted = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = rows.withColumn("whole", F.floor(wanted)).withColumn("part", wanted - F.floor(wanted))
    rounded = round_fractions(rows.filter("part > 0"), folder).select("tie", F.col("part").alias("extra"))
    done = rows.join(rounded, "tie", "left")
    return done.withColumn("copies", (F.col("whole") + F.coalesce("extra", F.lit(0))).cast("int")).drop(
        "tie", "whole", "part", "extra", "copy")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes that gives sources the weights 5, 2, 1, repeating."""
    rows = read_documents(spark, folder).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix(rows).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"),
                            "source", "copies")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken."""
    others = [c for c in docs.columns if c != "text"]
    row = F.md5(F.to_json(F.struct(F.md5("text").alias("text"), F.struct(*others).alias("rest"))))
    keyed = docs.withColumn("_row", row)
    taken = mix(keyed.select("source", "_row", word_count(F.col("text")).alias("size")))
    taken = taken.groupBy("_row").agg(F.sum("copies").cast("int").alias("_copies")).filter("_copies > 0")
    kept = keyed.dropDuplicates(["_row"]).join(taken, "_row")
    return kept.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)
