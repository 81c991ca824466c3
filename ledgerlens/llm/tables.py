"""Readers of the corpus tables and the folders where operators keep written intermediate tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_root


BATCH_BYTES = 4 << 20


def _bounded(spark: SparkSession) -> SparkSession:
    """Bound the batches that go to Python workers by bytes, since a text can be as large as thousands of others."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    return _bounded(spark).read.parquet(f"{folder}/documents.parquet")


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The ``pages`` table: page_id, url, html."""
    return _bounded(spark).read.parquet(f"{folder}/pages.parquet")


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh shared folder for the tables and files of one run."""
    return f"{checkpoint_root(_bounded(spark))}/corpus/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, folder: str, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` written as Parquet under the shared ``folder`` and read back.

    Later steps then read it from storage: nothing is computed twice and a lost executor costs only its own tasks.
    Token ids take about a quarter less space with ``zstd``; snappy hardly shortens them.
    """
    df.write.parquet(f"{folder}/{name}", compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")


def text_digest(text: Column) -> Column:
    """16 bytes that stand for a text in joins, so that the text itself is not shuffled."""
    return F.unhex(F.md5(text))


def numbered(df: DataFrame) -> DataFrame:
    """The rows of ``df`` with ``copy``: 1, 2, ... among equal rows.

    Equal rows then differ, so hashing them deals even a row that repeats without end over many groups.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copy"))
    return counted.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copy"))))
