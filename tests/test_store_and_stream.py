"""Cases in which rows were once lost or misread: late generations, part files, text after an object, odd white space."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.normalize import utc_instant, utc_literal, written_date
from ledgerlens.operators.social import gap_consistency
from ledgerlens.plans import jobs, reports
from ledgerlens.plans.store import GoldStore
from ledgerlens.session import input_tag
from ledgerlens.sources.snapshots import is_json_object
from ledgerlens.streaming.refresh import snapshot_stream_refresh
from tests.conftest import make_objects, snap_path


def ads(month, spend):
    return {"metrics": [{"campaign_id": "c", "campaign_name": "n", "months": [{"month": month, "days": [{"spend": spend}]}]}]}


def write_inputs(spark, folder, objects):
    objects.repartition(2).write.mode("overwrite").parquet(f"{folder}/snapshot_objects.parquet")
    empty = {"snapshot_cursor": "client_key string, platform string, last_generation string, last_updated timestamp",
             "ga_daily": "client_key string, property_id string, date string, sessions bigint, transactions bigint, purchaseRevenue double",
             "run_requests": "request_id bigint, client_key string, requested_at timestamp, entry string, platforms string"}
    for name, schema in empty.items():
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("text, expected", [
    ('{"a":1}', True), (' {"a":{"b":[1]}} \n', True), ('{"a":1,"a":2}', True), ("{}", True),
    ('{"a":1} x', False), ('{"a":1}{"b":2}', False), ('{"a":1},{"b":2}', False), ("[{}]", False), ("null", False),
    ("", False), ('{"a":', False), ('{"a":1},{}]', False), ('{"a":1},{"b":2}] rest', False), ("{'a':1}", False), ("5", False), (None, False),
])
def test_one_json_object(spark, text, expected):
    assert spark.createDataFrame([(text,)], "c string").select(is_json_object(F.col("c"))).first()[0] is expected


def test_late_generation_is_applied(spark, tmp_path):
    new = (1, snap_path("a", "meta-ads"), 20_000, ads("2025-02-01", "5"))
    late = (2, snap_path("a", "meta-ads"), 10_000, ads("2025-01-01", "7"))
    folder, store = write_inputs(spark, tmp_path / "in", make_objects(spark, [new])), str(tmp_path / "store")
    jobs.replay_snapshot_history(spark, folder, store).collect()
    write_inputs(spark, tmp_path / "in", make_objects(spark, [new, late]))
    rows = {r["gold_table"]: r["rows"] for r in jobs.replay_snapshot_history(spark, folder, store).collect()}
    assert rows == {"ads_monthly": 2}


def test_stream_reads_part_files(spark, tmp_path):
    objects = make_objects(spark, [(1, snap_path("a", "meta-ads"), 100, ads("2025-02-01", "5")), (2, snap_path("b", "meta-ads"), 200, ads("2025-02-01", "5"))])
    folder = write_inputs(spark, tmp_path / "in", objects)
    found = snapshot_stream_refresh(spark, folder, str(tmp_path / "store")).collect()
    assert {(r["client_key"], r["last_generation"]) for r in found} == {("a", "100"), ("b", "200")}


def test_input_tag_does_not_depend_on_the_working_directory(tmp_path, monkeypatch):
    before = input_tag("s3://bucket/raw")
    monkeypatch.chdir(tmp_path)
    assert input_tag("s3://bucket/raw") == before
    assert input_tag("raw") == input_tag(str(tmp_path / "raw"))


def test_times_and_white_space(spark):
    row = spark.createDataFrame([("\t2024-01-02 ", "2024-01-02T10:00Z", " \t2024-01-02T10:00:05-03:00")], "a string, b string, c string").select(
        written_date("a").cast("string"), utc_instant("b").cast("string"), utc_instant("c").cast("string")).first()
    assert tuple(row) == ("2024-01-02", "2024-01-02 10:00:00", "2024-01-02 13:00:05")


def test_constant_instants_are_utc_on_any_machine(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        assert spark.range(1).select(utc_literal(dt.datetime(2026, 1, 1)).cast("string")).first()[0] == "2026-01-01 00:00:00"
    finally:
        monkeypatch.undo()
        time.tzset()


def test_posting_gaps_of_many_posts(spark):
    day = 86_400_000_000
    gaps = [1 + k % 3 for k in range(2999)]
    at = [sum(gaps[:k]) * day for k in range(3000)]
    mean = sum(gaps) / len(gaps)
    expected = 1 - (sum((g - mean) ** 2 for g in gaps) / len(gaps)) ** 0.5 / mean
    began = time.time()
    found = [spark.createDataFrame([(x,)], "t array<bigint>").select(gap_consistency(F.col("t"))).first()[0]
             for x in (at[::-1], [0, day], [5, 5, 5], [])]
    assert found == pytest.approx([expected, 0, 0, 0]) and time.time() - began < 20


def test_rejected_snapshots_are_kept_with_their_reason(spark, tmp_path):
    objects = make_objects(spark, [(1, snap_path("a", "meta-ads"), 100, '{"a":1} x'), (2, snap_path("b", "meta-ads"), 200, ads("2025-02-01", "5"))])
    folder, store = write_inputs(spark, tmp_path / "in", objects), str(tmp_path / "store")
    done = jobs.transform_snapshots(spark, folder, store).collect()
    assert [(r["object_id"], r["rows_written"]) for r in done] == [(2, 1)]
    kept = GoldStore(spark, store).snapshots.where("NOT accepted").select("object_id", "reason").collect()
    assert [tuple(r) for r in kept] == [(1, "not a JSON object")]


def test_daily_panel_reads_only_the_daily_table(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    read = reports.panel_ga_daily(spark, folder).inputFiles()
    assert read and all("ga_daily" in file for file in read)
