"""Token counts with a cache keyed by content.

Texts are normalised, digested and joined with the counts that earlier runs stored for the same tokenizer. Only the
distinct texts that no run has met are encoded, and their counts are appended to the cache.

Defined results: a null text counts as an empty one and has 0 tokens; repeated rows each get their row back; other
columns of the documents pass through unless they bear the name of a result column, which replaces them.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.batches import slices
from ledgerlens.llm.tables import read_documents, text_digest, work_folder, written
from ledgerlens.llm.tokenizing import encoder
from ledgerlens.session import job_folder

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"
CONTEXT_TOKENS = 512


def whole_text(text: Column) -> Column:
    """The normalisation under which every tokenizer gives the same count: only null becomes empty."""
    return F.coalesce(text, F.lit(""))


def _encode_counts(tokenizer: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            _, starts = encoder(tokenizer).encode(batch.column("text"))
            yield pa.record_batch({"digest": batch.column("digest"), "n_tokens": pa.array(np.diff(starts))})

    return run


def with_token_counts(docs: DataFrame, tokenizer: str, cache: str, text: str = "text",
                      normalise: Callable[[Column], Column] = whole_text) -> DataFrame:
    """``docs`` with ``n_tokens``, the tokens of ``text`` by the tokenizer file, without added special tokens.

    ``cache`` is a shared folder that keeps counts between runs; it may serve several tokenizers. ``normalise`` may
    merge texts that the tokenizer does not tell apart, such as letter case for one that lower-cases.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as file:
        version = hashlib.sha256(file.read()).hexdigest()
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)  # so that the folder exists

    def stored() -> DataFrame:
        rows = spark.read.schema(CACHE_SCHEMA).parquet(cache).filter(F.col("tokenizer") == version)
        return rows.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    content = normalise(F.col(text))
    texts = docs.select(text_digest(content).alias("digest"), content.alias("text")).dropDuplicates(["digest"])
    new = texts.join(stored(), "digest", "left_anti").mapInArrow(_encode_counts(tokenizer), "digest binary, n_tokens bigint")
    new.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache)
    # Written, so that the join can split a text that very many rows share.
    counts = written(stored(), work_folder(spark, "token-counts"), "counts").withColumnsRenamed({"digest": "_digest", "n_tokens": "_n_tokens"})
    keyed = docs.drop("n_tokens").withColumn("_digest", text_digest(content))
    return keyed.join(counts, "_digest").withColumnRenamed("_n_tokens", "n_tokens").drop("_digest")


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it outgrows a context of 512 tokens.

    The cache lies in the shared job folder, one for each input folder.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_documents(spark, folder)
    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    cache = job_folder(spark, f"token-counts/{hashlib.sha256(folder.encode()).hexdigest()[:16]}")
    counted = with_token_counts(sized, tokenizer, cache)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))
