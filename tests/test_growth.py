"""Work that must stay spread out and be done once, however large the landing bucket grows.

All payloads here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import functions as F

from ledgerlens.functions.normalize import is_decimal, lenient_double, lenient_long, written_date
from ledgerlens.operators import catalog
from ledgerlens.operators.quarantine import accepted_platform, parse_all_platforms
from ledgerlens.plans import jobs, reports, store
from tests.conftest import make_objects, snap_path
from tests.test_stored_gold import orders, upload, write


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def stores(spark, count):
    """Store snapshots of as many clients, one sale each."""
    return [upload(spark, k, f"c{k}", "tiendanube", dt.datetime(2025, 1, 10), orders((k, "2025-01-05", 5))) for k in range(1, count + 1)]


def test_bodies_are_dealt_out_by_size(spark, tmp_path, monkeypatch):
    folder = write(spark, tmp_path / "in", stores(spark, 40))
    objects = spark.read.parquet(f"{folder}/snapshot_objects.parquet").coalesce(1)
    monkeypatch.setattr(store, "BYTES_AT_ONCE", 1000)
    gold = store.GoldStore(spark, str(tmp_path / "store"))
    assert gold.update(objects) == 40 and gold.update(objects) == 0
    per_file = [r["count"] for r in gold.parsed.groupBy(F.input_file_name()).count().collect()]
    assert sum(per_file) == 40 and max(per_file) <= 30
    assert gold["tn_sales_monthly"].count() == 40


def test_a_body_is_parsed_once(spark):
    rows = [(k, snap_path("a", d), k, {"ventas_diarias": {"2025-01-05": []}}) for k, d in enumerate(("tiendanube", "ga", "merchant"))]
    plan = optimized(parse_all_platforms(make_objects(spark, rows), keep_docs=True))
    assert plan.count("StructField(ventas_diarias") == 1 and plan.count("StructField(series") == 1


def test_a_product_is_parsed_once(spark):
    body = {"metrics": {"products": {"products": [{"source": "feed", "offerId": " x ", "id": "1"}, {"source": "feed", "id": "x"}]}}}
    docs = accepted_platform(make_objects(spark, [(1, snap_path("a", "merchant"), 1, body)]), "merchant")
    checks = catalog.checked_products(catalog.catalog_products(docs))
    assert [(r.product_key, r.position) for r in checks.collect()] == [("x", 0)]
    assert optimized(checks).lower().count("parsejson") == 1


def test_the_policy_grid_finds_its_clients_once(spark, tmp_path):
    grid = reports.score_policy_grid(spark, write(spark, tmp_path / "in", stores(spark, 2)))
    assert grid.count() == 24
    assert optimized(grid).count("Union") <= 6


def test_gold_tables_are_written_side_by_side(spark, tmp_path, monkeypatch):
    folder, append, both = write(spark, tmp_path / "in", stores(spark, 1)), jobs.append, threading.Barrier(2, timeout=60)

    def meets(*args, **options):
        both.wait()  # breaks unless another table is written meanwhile
        append(*args, **options)

    monkeypatch.setattr(jobs, "append", meets)
    assert {r.gold_table: r.rows for r in jobs.gold_write(spark, folder).collect()}["tn_sales_monthly"] == 1


def test_first_parse_joins_nothing(spark, tmp_path):
    ids = spark.range(3).withColumnRenamed("id", "object_id")
    assert "Join" not in optimized(ids.join(store.read_log(spark, str(tmp_path / "none"), "object_id bigint"), "object_id", "left_anti"))


def test_untrimmed_texts_read_as_trimmed_ones(spark):
    texts = ["2024-01-31T23:30:00-03:00", " 2024-01-31", "2024-02-30", "2024-01-31\n", "20240131", " 31 Jan 2024 ", "", " ", None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(written_date("t")).collect()
    day = dt.date(2024, 1, 31)
    assert [r[0] for r in found] == [day, day, None, day, day, day, None, None, None]
    numbers = ["1.5", " 1.5 ", "1.5\n", "1 5", "x", "", None]
    assert [r[0] for r in spark.createDataFrame([(t,) for t in numbers], "t string").select(is_decimal("t")).collect()] == [True, True, True, False, False, False, False]


def test_plain_numbers_are_read_without_trimming(spark):
    texts = spark.createDataFrame([(t,) for t in ["1.5", "\u2003-7.9\u2003", "2\u2028", "1e400", "1d", " ", None]], "t string")
    found = texts.select(lenient_double("t"), lenient_long("t")).collect()
    assert [tuple(r) for r in found] == [(1.5, 1), (-7.9, -7), (2.0, 2), (float("inf"), 0), (0.0, 0), (0.0, 0), (0.0, 0)]
    for reader in (lenient_double, lenient_long):
        plan = optimized(spark.range(1).selectExpr("string(id) AS t").repartition(1).select(reader("t")))
        assert "trim(" not in plan.split("THEN ")[1].split(",")[0]
