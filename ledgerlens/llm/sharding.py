"""Shards that all hold the same mixture of sources: proportional stratified interleaving.

Rows are shuffled within their source by a seeded hash and ranked there. Sorting all rows by rank over source size
interleaves the sources evenly, and cutting that order into equal runs gives shards whose mixture matches the whole.

Ranks come from counts of hash ranges plus an order within each range, so no task sorts a whole source.

Defined results: rows without a source form a source of their own; repeated rows are placed one by one; a table with
fewer rows than shards leaves some shards empty. Reruns with the same seed agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import numbered, read_documents, work_folder, written

SHARDS = 16
ROWS_PER_RANGE = 10_000


def _ranked(df: DataFrame, stratum: list[str], value: str, bucket: Column, name: str) -> DataFrame:
    """``df`` with ``name``: the 0-based rank of ``value`` within ``stratum``; ``bucket`` grows with ``value``."""
    df = df.withColumn("_bucket", bucket)
    sizes = df.groupBy(*stratum, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*stratum).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    keys = [*stratum, "_bucket"]
    sizes = sizes.withColumnsRenamed({k: f"_of{k}" for k in keys})
    same = [df[k].eqNullSafe(sizes[f"_of{k}"]) for k in keys]
    within = Window.partitionBy(*keys).orderBy(value, "tie")
    out = df.join(sizes, same).withColumn(name, F.col("_before") + F.row_number().over(within) - 1)
    return out.drop("_before", *(f"_of{k}" for k in keys), "_bucket")


def _with_common_shares(ranked: DataFrame) -> DataFrame:
    """``ranked`` with ``below``: the last share up to the row's own, in its range, that too many rows for a range have.

    Many sources of one size have rows of equal share, which only ``tie`` can spread; ``below.bits`` of it are enough.
    """
    common = ranked.groupBy("range", "share").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > ROWS_PER_RANGE)
    bits = F.ceil(F.log2(F.col("n") / ROWS_PER_RANGE)).cast("int").alias("bits")
    common = common.groupBy(F.col("range").alias("_range")).agg(F.collect_list(F.struct("share", bits)).alias("common"))
    out = ranked.join(F.broadcast(common), F.col("range") == F.col("_range"), "left")
    return out.withColumn("below", F.array_max(F.filter("common", lambda c: c["share"] <= F.col("share")))).drop("_range", "common")


def interleave(df: DataFrame, shards: int = SHARDS, source: str = "source", seed: int = 17) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, its place there, gapless from 0.

    Shard sizes differ by one row at most. Pass keys and small columns, and join texts to the result by key.
    """
    folder = work_folder(df.sparkSession, "shards")
    names = df.columns
    rows = numbered(df.withColumnsRenamed({c: f"in_{c}" for c in names}))
    stratum = f"in_{source}"
    rows = written(rows.withColumn("tie", F.xxhash64(F.lit(seed), *rows.columns)), folder, "rows")
    total = rows.count()
    bits = max(1, (total // ROWS_PER_RANGE).bit_length())
    # Ties of the hash are broken by all columns, which differ after numbering.
    ranked = _ranked(rows, [stratum], "tie", F.shiftright("tie", 64 - bits), "rank")
    size = rows.groupBy(F.col(stratum).alias("_source")).agg(F.count(F.lit(1)).alias("_size"))
    ranked = ranked.join(size, ranked[stratum].eqNullSafe(size["_source"])).drop("_source")
    ranked = written(ranked.withColumn("share", (F.col("rank") + 0.5) / F.col("_size")), folder, "ranked")
    ranked = _with_common_shares(ranked.withColumn("range", F.floor(F.col("share") * (1 << bits))))
    common = F.coalesce(F.col("below.share") == F.col("share"), F.lit(False))
    bucket = F.struct("range", F.coalesce("below.share", F.lit(-1.0)).alias("from"), (~common).alias("above"),
                      F.when(common, F.expr("shiftright(tie, 64 - below.bits)")).otherwise(F.lit(0)).alias("tie"))
    placed = _ranked(ranked, [], "share", bucket, "place")
    shard = F.floor(F.col("place") * shards / F.lit(max(1, total)))
    first = F.ceil(F.col("shard") * total / F.lit(shards))
    placed = placed.withColumn("shard", shard.cast("int")).withColumn("slot", (F.col("place") - first).cast("long"))
    return placed.select(*(F.col(f"in_{c}").alias(c) for c in names if c not in ("shard", "slot")), "shard", "slot")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 16 shards of equal row counts and equal mixtures of sources."""
    text = F.coalesce("text", F.lit(""))
    rows = read_documents(spark, folder).select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = interleave(rows)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source")
