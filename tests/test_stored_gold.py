"""Stored gold over time: idle reruns, incremental refreshes, scores of earlier rounds, and the snapshots behind a score.

All payloads here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import history, jobs, provenance, reports
from ledgerlens.plans.store import GoldStore
from tests.conftest import OBJECT_SCHEMA, snap_path

REQUESTS = ("request_id bigint, client_key string, requested_at timestamp, entry string, platforms string, months_back bigint, "
            "aggregate_last_n bigint, followers_override bigint, engagement_override double, ga_fallback_aov double, rrss_policy string, blend_policy string")
EMPTY = {"snapshot_cursor": "client_key string, platform string, last_generation string, last_updated timestamp",
         "ga_daily": "client_key string, property_id string, date string, sessions bigint, transactions bigint, purchaseRevenue double"}


def upload(spark, number, client, folder, at, body):
    """One object row; its generation follows the upload time."""
    import json

    text = json.dumps(body)
    micros = int(at.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    return (number, snap_path(client, folder), micros * 100, at, len(text), text)


def orders(*found):
    return {"ventas": [{"id": i, "created_at": day, "total": total, "currency": "ARS"} for i, day, total in found]}


def write(spark, folder, objects, requests=(), cursor=()):
    folder = str(folder)
    utc = [(*row[:3], row[3].replace(tzinfo=dt.timezone.utc), *row[4:]) for row in objects]
    spark.createDataFrame(utc, OBJECT_SCHEMA).write.mode("overwrite").parquet(f"{folder}/snapshot_objects.parquet")
    spark.createDataFrame(list(requests), REQUESTS).write.mode("overwrite").parquet(f"{folder}/run_requests.parquet")
    for name, schema in EMPTY.items():
        spark.createDataFrame(list(cursor) if name == "snapshot_cursor" else [], schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def files(root):
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if "/_work" not in d}


def request(number, client, entry, at=dt.datetime(2025, 6, 15), platforms=None):
    return (number, client, at, entry, platforms, *[None] * 7)


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_refresh_takes_in_only_what_changed(spark, tmp_path):
    jan, feb = dt.datetime(2025, 1, 10), dt.datetime(2025, 2, 10)
    first = upload(spark, 1, "a", "tiendanube", jan, orders((1, "2025-01-05", 9_000_000)))
    other = upload(spark, 2, "b", "tiendanube", jan, orders((1, "2025-01-05", 1)))
    asked = [request(1, "a", "refresh"), request(2, "b", "refresh", platforms="ga")]
    folder, store = write(spark, tmp_path / "in", [first, other], asked), str(tmp_path / "store")

    def refresh():
        return {r.client_key: (r.processed, r.score) for r in jobs.incremental_refresh(spark, folder, store).collect()}

    one = refresh()
    assert one["a"][0] == ["tn"] and one["a"][1] > 0 and one["b"] == ([], 0)
    stored = files(store)
    # No news: nothing is processed and no table changes.
    assert refresh() == {"a": ([], 0), "b": ([], 0)}
    assert files(store) == stored
    # A new snapshot of one client: only its body is parsed, and only that client is scored again.
    second = upload(spark, 3, "a", "tiendanube", feb, orders((2, "2025-02-05", 30_000_000)))
    write(spark, tmp_path / "in", [first, other, second], asked)
    two = refresh()
    assert two["a"][0] == ["tn"] and two["a"][1] > one["a"][1] and two["b"] == ([], 0)
    assert GoldStore(spark, store).parsed.groupBy("batch").count().select("count").orderBy("count").collect() == [(1,), (2,)]
    assert [tuple(r) for r in jobs.stored_scores(spark, store).select("client_key", "score").collect()] == [("a", two["a"][1])]
    assert refresh()["a"] == ([], 0)


def test_a_stopped_update_is_completed(spark, tmp_path, monkeypatch):
    rows = [upload(spark, k, "a", "tiendanube", dt.datetime(2025, k, 10), orders((k, f"2025-0{k}-05", 5))) for k in (1, 2)]
    folder, store = write(spark, tmp_path / "in", rows), str(tmp_path / "store")
    from ledgerlens.plans import store as module

    transform, done = module.transform_table, []

    def stops(table, *args):
        if table == "social_metrics":
            raise RuntimeError("executor lost")
        done.append(table)
        return transform(table, *args)

    monkeypatch.setattr(module, "transform_table", stops)
    with pytest.raises(RuntimeError):
        jobs.replay_snapshot_history(spark, folder, store)
    assert "tn_sales_monthly" in done
    monkeypatch.undo()
    assert jobs.replay_snapshot_history(spark, folder, store).collect()[0].rows == 2
    assert GoldStore(spark, store).rows("tn_sales_monthly").count() == 2


def test_cursor_moves_after_gold_and_scores(spark, tmp_path, monkeypatch):
    rows = [upload(spark, 1, "a", "tiendanube", dt.datetime(2025, 1, 10), orders((1, "2025-01-05", 5)))]
    folder, store = write(spark, tmp_path / "in", rows), str(tmp_path / "store")

    def fails(*args):
        raise RuntimeError("no space")

    monkeypatch.setattr(jobs, "replace_scores", fails)
    with pytest.raises(RuntimeError):
        jobs.cursor_advance(spark, folder, store)
    assert not os.path.exists(os.path.join(store, "cursor"))
    monkeypatch.undo()
    found = jobs.cursor_advance(spark, folder, store).collect()
    assert [(r.client_key, r.platform, r.last_generation) for r in found] == [("a", "tn", str(rows[0][2]))]
    assert jobs.stored_scores(spark, store).count() == 1
    stored = files(store)
    assert jobs.cursor_advance(spark, folder, store).collect() == found and files(store) == stored


def test_later_uploads_leave_earlier_rounds_alone(spark, small, tmp_path):
    objects = spark.read.parquet(f"{small}/snapshot_objects.parquet")
    middle = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    folder, store = str(tmp_path / "in"), str(tmp_path / "store")
    for name in ("ga_daily", "run_requests", "snapshot_cursor"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")

    def run(rows):
        rows.write.mode("overwrite").parquet(f"{folder}/snapshot_objects.parquet")
        return {(r.as_of, r.client_key): (r.snapshots, r.score) for r in history.score_history(spark, folder, store).collect()}

    early, late = run(objects.where(F.col("uploaded_at") < F.lit(middle))), run(objects)
    assert early and len(late) > len(early)
    assert {k: v for k, v in late.items() if k[0] <= middle.date()} == early
    # The last round knows everything, as a portfolio run on that day does.
    grid = reports.score_policy_grid(spark, folder).where("rrss_policy = 'renormalize' AND blend_policy = 'split'")
    scores = {r.client_key: r.score for r in grid.collect()}
    last = {client: score for (as_of, client), (_, score) in late.items() if as_of == dt.date(2026, 1, 1)}
    assert last and all(scores.get(client) == score for client, score in last.items())


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_a_score_rests_on_the_snapshots_listed(spark, data_dir, tmp_path, data):
    """Scoring from only the snapshots behind each request gives the same score."""
    source = os.path.join(data_dir, data)
    listed = provenance.score_sources(spark, source)
    listed.write.parquet(str(tmp_path / "sources"))
    listed = spark.read.parquet(str(tmp_path / "sources"))
    assert listed.count() == listed.dropDuplicates(["request_id", "object_id"]).count() > 0
    want = {r.request_id: r.score for r in reports.final_score(spark, source).collect()}
    folder = str(tmp_path / "in")
    # One client per request, so that each request sees its own snapshots only.
    own = F.concat("client_key", F.lit("#"), F.col("request_id").cast("string"))
    requests = spark.read.parquet(f"{source}/run_requests.parquet").where("entry = 'score'").dropDuplicates(["request_id"])
    requests.withColumn("client_key", own).write.parquet(f"{folder}/run_requests.parquet")
    objects = spark.read.parquet(f"{source}/snapshot_objects.parquet").join(listed.select("object_id", "request_id"), "object_id")
    path = F.regexp_replace("path", r"^(landing/[^/]*)", F.concat(F.lit("$1#"), F.col("request_id").cast("string")))
    objects.withColumn("path", path).withColumn("object_id", F.xxhash64("object_id", "request_id")).drop("request_id").write.parquet(f"{folder}/snapshot_objects.parquet")
    daily = spark.read.parquet(f"{source}/ga_daily.parquet").join(requests.select("client_key", "request_id"), "client_key")
    daily.withColumn("client_key", own).drop("request_id").write.parquet(f"{folder}/ga_daily.parquet")
    assert {r.request_id: r.score for r in reports.final_score(spark, folder).collect()} == want


def test_late_orders_do_not_hide_the_rest_of_a_month(spark, tmp_path):
    october = [(k, "2024-10-05", 10) for k in range(105)]
    rows = [
        upload(spark, 1, "a", "tiendanube", dt.datetime(2024, 10, 31), orders(*october)),
        upload(spark, 2, "a", "tiendanube", dt.datetime(2024, 11, 30), orders(*october[:3], (3, "2024-10-05", 11), (None, "2024-10-05", 7))),
        upload(spark, 3, "a", "tiendanube", dt.datetime(2025, 1, 31), orders((4, "2024-10-05", 12), (4, "2024-10-05", 13))),
    ]
    found = reports.sales_restatement(spark, write(spark, tmp_path / "in", rows)).collect()
    assert [(r.month, r.currency, r.orders, r.gross_revenue, r.gold_orders, r.gold_revenue, r.missing_orders) for r in found] == [
        (dt.date(2024, 10, 1), "ARS", 105, 1054.0, 2, 25.0, 103)]


def test_new_arrears_follow_the_newest_view_of_each_month(spark, tmp_path):
    def registry(**months):
        return {"historicas": {"periodos": [{"periodo": m[1:], "entidades": [{"entidad": e, "situacion": s} for e, s in found]} for m, found in months.items()]}}

    rows = [
        upload(spark, 1, "a", "bcra", dt.datetime(2024, 6, 1), registry(m202401=[("X", 1), ("Y", 5)], m202402=[("X", 4)], m202403=[("X", 2)])),
        # February is restated: X was fine then. March no longer lists X, and April finds it in arrears.
        upload(spark, 2, "a", "bcra", dt.datetime(2024, 7, 1), registry(m202402=[("X", "2"), (None, 0)], m202403=[], m202404=[("X", 3), ("X", 4), ("Y", 5)])),
        upload(spark, 3, "a", "bcra", dt.datetime(2024, 8, 1), registry(m202405=[("X", 5), (None, 3)], m202406=[("X", 1)], m202407=[("X", 3)])),
    ]
    found = reports.new_arrears(spark, write(spark, tmp_path / "in", rows)).orderBy("month").collect()
    assert [(r.entidad, r.month, r.grade, r.previous_month, r.previous_grade) for r in found] == [
        ("X", dt.date(2024, 4, 1), 4, dt.date(2024, 2, 1), 2), ("X", dt.date(2024, 7, 1), 3, dt.date(2024, 6, 1), 1)]


def test_extracts_hold_the_rows_a_request_may_read(spark, tmp_path):
    rows = [upload(spark, k, c, "tiendanube", dt.datetime(2025, 5, k), orders((1, "2025-04-05", 5), (2, "2025-05-01", 6), (3, "2020-01-01", 7))) for k, c in ((1, "a"), (2, "b"))]
    asked = [request(1, "a", "refresh"), request(2, "a", "refresh", platforms="tn,tn"), request(3, "a", "refresh", platforms="ig"),
             request(4, "A", "refresh"), request(5, "b", "score"), request(6, "a", "refresh", platforms="bogus")]
    folder = write(spark, tmp_path / "in", rows, asked)
    found = jobs.gold_extract(spark, folder, str(tmp_path / "out")).orderBy("request_id").collect()
    april, may = dt.date(2025, 4, 1), dt.date(2025, 5, 1)
    assert [tuple(r) for r in found] == [(k, "a", "tn_sales_monthly", 2, april, may) for k in (1, 2)]
    written = spark.read.parquet(str(tmp_path / "out" / "tn_sales_monthly"))
    assert written.count() == 4 and {"extract", "gross_revenue", "currency"} <= set(written.columns)
    recent = GoldStore(spark, reports.Inputs(spark, folder).gold.root).newest("tn_sales_monthly", F.col("part") >= F.lit(april))
    scan = next(line for line in recent._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line)
    assert "PartitionFilters: [isnotnull(part" in scan
