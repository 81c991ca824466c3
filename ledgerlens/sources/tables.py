"""Readers for the raw input tables.

Each table is one Parquet dataset named ``<folder>/<name>.parquet``.  Only
the columns a job selects are read (Catalyst prunes the scan), and filters on
plain columns reach the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("snapshot_objects", "snapshot_cursor", "ga_daily", "run_requests")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table from ``folder``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def snapshot_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored generation of every object in the landing bucket."""
    return read_table(spark, folder, "snapshot_objects")


def snapshot_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """Last processed generation per client and platform."""
    return read_table(spark, folder, "snapshot_cursor")


def ga_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily web analytics loaded by a separate job."""
    return read_table(spark, folder, "ga_daily")


def run_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests to refresh or score a client."""
    return read_table(spark, folder, "run_requests")
