"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and works on all that the stage before kept; all but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.mixing import mixed_documents
from ledgerlens.llm.near_duplicates import without_near_duplicates
from ledgerlens.llm.packing import packed_documents
from ledgerlens.llm.quality_rules import keep_good
from ledgerlens.llm.repeated_spans import without_repeats
from ledgerlens.llm.tables import read_documents, work_folder, written


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 250 bytes, about forty words, that occur more than once; drop documents left without text."""
    cut = without_repeats(docs, length=250).filter(F.length(F.trim("text")) > 0)
    return cut.withColumn("n_chars", F.char_length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that the sources come near their target weights."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the tokenised documents into sequences of at most 2048 tokens."""
    return packed_documents(docs)


STAGES = [
    ("quality rules", keep_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet and read again by the next."""
    docs, work = read_documents(spark, folder), work_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = written(stage(spark, docs, folder), work, f"stage-{number}")
    return docs
