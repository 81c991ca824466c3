"""Laws and round trips of the jobs on the small data tables."""

import json
import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.normalize import written_date
from ledgerlens.plans import jobs, reports
from ledgerlens.plans.gold import gold_counts
from ledgerlens.plans.store import GoldStore
from ledgerlens.schemas import gold_column_names
from ledgerlens.streaming import refresh


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def _rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def test_scores_are_integers_in_range_and_errors_explain_nulls(spark, odd):
    rows = jobs.score_clients(spark, odd, store_root=tempfile.mkdtemp()).collect()
    assert rows
    for r in rows:
        assert (r.score is None) == (r.error is not None)
        assert r.score is None or 1 <= r.score <= 1000


def test_keyed_upsert_equals_full_replay(spark, small):
    merged = jobs.keyed_upsert(spark, small)
    replay = reports.Inputs(spark, small).gold["tn_sales_monthly"].select(*gold_column_names("tn_sales_monthly"))
    assert _rows(merged) == _rows(replay)


def test_replay_rerun_is_idempotent_and_matches_lazy_state(spark, small):
    root = tempfile.mkdtemp()
    first = _rows(jobs.replay_snapshot_history(spark, small, store_root=root))
    second = _rows(jobs.replay_snapshot_history(spark, small, store_root=root))
    assert first == second
    lazy = _rows(reports.replay_counts(spark, small))
    assert first == lazy


def test_stream_final_state_equals_replay(spark, small):
    root = tempfile.mkdtemp()
    got = _rows(refresh.snapshot_stream_refresh(spark, small, store_root=root))
    again = _rows(refresh.snapshot_stream_refresh(spark, small, store_root=root))
    assert got == again
    verdicts = reports.Inputs(spark, small).gold.snapshots.where("accepted")
    best = verdicts.groupBy("client_key", "platform").agg(F.max_by("object_id", "generation").alias("object_id"),
                                                          F.max("generation").alias("g"))
    want = _rows(best.select("client_key", "platform", F.col("g").cast("string"), "object_id"))
    assert got == want
    assert _rows(gold_counts(GoldStore(spark, root))) == _rows(reports.replay_counts(spark, small))


def test_policy_grid_laws(spark, small):
    grid = reports.score_policy_grid(spark, small).collect()
    by = defaultdict(dict)
    for r in grid:
        by[(r.client_key, r.rrss_policy)][r.blend_policy] = r.score
    assert by
    for scores in by.values():
        if scores["best"] is not None and scores["split"] is not None:
            assert scores["best"] >= scores["split"]


def test_store_sales_match_a_direct_reading_of_the_payloads(spark, small):
    """Monthly sales recomputed in plain Python from the accepted store payloads."""
    inp = reports.Inputs(spark, small)
    acc = inp.gold.snapshots.where("accepted AND platform = 'tn'").select("object_id")
    bodies = inp.objects.join(acc, "object_id", "left_semi").select("object_id", "content").collect()
    texts = set()
    docs = {}
    for r in bodies:
        doc = json.loads(r.content)
        orders = doc.get("ventas") or [o for arr in (doc.get("ventas_diarias") or {}).values() for o in (arr or [])]
        docs[r.object_id] = [o for o in orders if o]
        texts.update(o.get("created_at") for o in docs[r.object_id] if o.get("created_at"))
    dates = dict(spark.createDataFrame([(t,) for t in texts], "t string")
                 .select("t", written_date("t").alias("d")).collect())

    def num(v):
        return float(v) if v not in (None, "") else 0.0

    want = defaultdict(lambda: [0, 0.0, 0])
    for oid, orders in docs.items():
        for o in orders:
            d = dates.get(o.get("created_at"))
            if d is None:
                continue
            key = (oid, d.replace(day=1), o.get("currency") or "NA")
            want[key][0] += 1
            want[key][1] += num(o.get("total"))
            want[key][2] += int(str(o.get("payment_status") or "").lower() == "paid")
    got = {(r.object_id, r.month, r.currency): [r.orders, r.gross_revenue, r.paid]
           for r in reports.store_sales_monthly(spark, small).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k][0] == v[0] and got[k][2] == v[2] and abs(got[k][1] - v[1]) < 1e-6 * max(1.0, abs(v[1]))


def test_currency_shares_add_up(spark, odd):
    mix = reports.currency_mix(spark, odd)
    sums = mix.where(F.col("revenue_share").isNotNull()).groupBy("client_key", "month").agg(
        F.sum("revenue_share").alias("s")).collect()
    assert sums and all(abs(r.s - 1.0) < 1e-9 for r in sums)
