"""Tables changed within one run: keyed merges that read and write only the partitions they touch."""

import datetime as dt
import os

from ledgerlens.plans.store import StagedTable

SCHEMA = "k string, month date, v bigint"
M1, M2 = dt.date(2024, 1, 1), dt.date(2024, 2, 1)


def _rows(table):
    return {(r.k, r.month): r.v for r in table.read().collect()}


def _files(root):
    return {os.path.join(d, f) for d, _, files in os.walk(root) for f in files if f.endswith(".parquet")}


def test_upsert_replaces_equal_keys_and_adds_the_others(spark, tmp_path):
    table = StagedTable(spark.createDataFrame([("a", M1, 1), (None, M1, 2), ("b", M2, 3), ("c", None, 4)], SCHEMA), str(tmp_path), "month")
    source = spark.createDataFrame([("a", M1, 10), (None, M1, 20), ("d", M1, 30), ("c", None, 40)], SCHEMA)
    want = {("a", M1): 10, ("b", M2): 3, ("c", None): 40, ("d", M1): 30, (None, M1): 20}
    assert table.upsert(source, ("k", "month")) == (1, 3) and _rows(table) == want
    assert table.upsert(source, ("k", "month")) == (0, 4) and _rows(table) == want
    assert table.upsert(spark.createDataFrame([], SCHEMA), ("k", "month")) == (0, 0) and _rows(table) == want


def test_upsert_reads_and_writes_only_touched_partitions(spark, tmp_path):
    table = StagedTable(spark.createDataFrame([("a", M1, 1), ("b", M2, 2)], SCHEMA), str(tmp_path), "month")
    source = spark.createDataFrame([("a", M1, 5)], SCHEMA)
    scan = next(line for line in table.touched(source)._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line)
    assert "PartitionFilters: [isnotnull(month" in scan and "2024-01-01" in scan.replace("19723", "2024-01-01")
    before = {f for f in _files(table.folder) if "month=2024-02-01" in f}
    table.upsert(source, ("k", "month"))
    assert {f for f in _files(table.folder) if "month=2024-02-01" in f} == before
    assert _rows(table) == {("a", M1): 5, ("b", M2): 2}
