"""Document fingerprints: threshold-scaled sketches of word shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range. Sketches of different texts therefore keep
the same shingles, can be merged by union, and estimate how much of a short document a long one contains. A text with
no hash below that threshold keeps its smallest one, so that short texts can be told apart.

Defined results: a null text counts as empty; a text of fewer than five words is one shingle; a text without words has
an empty sketch, alike only to another empty one. Every step is a built-in Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.tables import read_documents

WORD = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 5
KEPT_ONE_IN = 4
ROWS_PER_RANGE = 4000
MOST_RANGES = 100_000


def shingle_sketch(text: Column, words: int = SHINGLE_WORDS, one_in: int = KEPT_ONE_IN) -> Column:
    """Sorted distinct shingle hashes below ``1 / one_in`` of the range of non-negative 64-bit hashes."""
    hashes = F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))

    def windows(h: Column) -> Column:
        last = F.size(h) - words
        whole = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(words))))
        return F.when(last >= 0, whole).when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(F.array().cast("array<bigint>"))

    # A one-element array binds the word hashes once; the lambda then reads them as a variable.
    shingles = F.flatten(F.transform(F.array(hashes), windows))
    positive = F.transform(shingles, lambda s: F.shiftrightunsigned(s, 1))

    def kept(s: Column) -> Column:
        low = F.filter(s, lambda x: x < (1 << 63) // one_in)
        return F.when(F.size(low) == 0, F.slice(F.array_sort(s), 1, 1)).otherwise(low)

    return F.array_sort(F.array_distinct(F.flatten(F.transform(F.array(positive), kept))))


def fingerprint(sketch: Column) -> Column:
    """A sketch as text: its hashes in hexadecimal, joined by commas."""
    return F.array_join(F.transform(sketch, lambda s: F.lower(F.hex(s))), ",")


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the smaller document's shingles that the other one has; 1 for equal sketches."""
    smaller = F.least(F.size(a), F.size(b))
    return F.when(smaller > 0, F.size(F.array_intersect(a, b)) / smaller).otherwise((a == b).cast("double"))


def resemblance(a: Column, b: Column) -> Column:
    """Estimated Jaccard likeness of two documents; 1 for equal sketches."""
    shared = F.size(F.array_intersect(a, b))
    return F.when(F.size(a) + F.size(b) > 0, shared / (F.size(a) + F.size(b) - shared)).otherwise(1.0)


def _range_starts(docs: DataFrame, key: str) -> list[int]:
    """Keys that begin each range of some thousand rows, from the greatest down; at most ``MOST_RANGES``."""
    rows, top = docs.agg(F.count(key), F.max(key)).first()
    ranges = min(MOST_RANGES, rows // ROWS_PER_RANGE + 1)
    if top is None or ranges == 1:
        return [] if top is None else [top]
    cuts = docs.agg(F.percentile_approx(key, [k / ranges for k in range(1, ranges)], 20 * ranges)).first()[0]
    return sorted({top, *cuts}, reverse=True)


def with_next_document(docs: DataFrame, carried: list[str], key: str = "doc_id") -> DataFrame:
    """``docs`` with ``next_<name>`` of each carried column: its value in the next document by descending key.

    After the last document comes the first. Equal keys are ordered by their carried values, null keys come last. Rows
    are dealt into key ranges, each holding a copy of the row that begins the following range, so no task orders all.
    """
    starts = _range_starts(docs, key)
    bounds = F.lit(starts).cast("array<bigint>") if starts else F.array().cast("array<bigint>")
    steps = [1 << b for b in reversed(range(max(1, len(starts)).bit_length()))]
    own = F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when(F.get(bounds, at + step) >= F.col(key), at + step).otherwise(at))
    own = F.when(F.col(key).isNull(), max(0, len(starts) - 1)).otherwise(own)
    before = F.when(F.col("_own") > 0, F.col("_own") - 1).otherwise(max(0, len(starts) - 1))
    real = F.struct(F.col("_own").alias("range"), F.lit(False).alias("copy"))
    copy = F.struct(before.alias("range"), F.lit(True).alias("copy"))
    places = F.when(F.get(bounds, F.col("_own")) == F.col(key), F.array(real, copy)).otherwise(F.array(real))
    dealt = docs.withColumn("_own", own).withColumn("_at", F.explode(places)).drop("_own")
    order = Window.partitionBy("_at.range").orderBy("_at.copy", F.desc_nulls_last(key), *carried)
    return dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in carried}).filter(~F.col("_at.copy")).drop("_at")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they and the next document are.

    The edited copy keeps the first half of the text and takes as many characters from the start of the next document.
    """
    docs = read_documents(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next_document(docs.withColumn("sketch", shingle_sketch(F.col("text"))), ["text", "sketch"])
    n_chars = F.char_length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - half), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    both = paired.select("doc_id", n_chars.cast("long").alias("n_chars"), "sketch", edited.alias("edited"),
                         F.coalesce("next_sketch", F.array().cast("array<bigint>")).alias("next_sketch"))
    done = both.withColumn("edited_sketch", shingle_sketch(F.col("edited")))
    return done.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("sketch")).alias("fingerprint"), fingerprint(F.col("edited_sketch")).alias("edited_fingerprint"),
        containment(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        containment(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("jaccard_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("jaccard_next"),
    )
