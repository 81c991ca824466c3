"""Catalog status, follower growth, score outcomes and the request log, each against a plain reading of its rule.

All payloads here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
from collections import defaultdict

from pyspark.sql import functions as F

from ledgerlens.operators import social
from ledgerlens.plans import history, jobs, reports, serving
from tests.test_stored_gold import files, orders, request, upload, write


def feed(**products):
    """A catalog of feed products, each 'sellable' or not."""
    full = {"source": "feed", "title": "t", "link": "l", "imageLink": "i", "price": {"value": 1, "currency": "ARS"}}
    return {"metrics": {"products": [{**full, "offerId": k, "availability": "in stock" if ok else "gone"} for k, ok in products.items()]}}


def test_catalog_status_over_time(spark, tmp_path):
    day = [dt.datetime(2025, 1, k) for k in range(1, 8)]
    bodies = [feed(x=True, y=False), feed(x=True), feed(), feed(x=False), feed(z=True), feed(z=True), feed(y=False, z=True)]
    rows = [upload(spark, k, "a", "merchant", at, body) for k, (at, body) in enumerate(zip(day, bodies))]
    rows.append(upload(spark, 9, "b", "merchant", day[2], feed(x=True)))
    found = history.catalog_history(spark, write(spark, tmp_path / "in", rows), str(tmp_path / "out"))
    # The third snapshot lists nothing and is passed over.
    assert {(r.client_key, r.product_key, r.status, r.valid_from.day, r.valid_to and r.valid_to.day, r.snapshots) for r in found.collect()} == {
        ("a", "x", "sellable", 1, 4, 2), ("a", "x", "blocked", 4, 5, 1), ("a", "x", "missing", 5, None, 3),
        ("a", "y", "blocked", 1, 2, 1), ("a", "y", "missing", 2, 7, 4), ("a", "y", "blocked", 7, None, 1),
        ("a", "z", "sellable", 5, None, 3), ("b", "x", "sellable", 3, None, 1)}
    assert spark.read.parquet(str(tmp_path / "out" / "catalog_history")).count() == 8


def test_catalog_history_equals_a_walk_through_the_snapshots(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    checks = [{(r[0], r[1]): r[2] for r in q(spark, source).select("object_id", "product_key", c).collect()} for q, c in (
        (reports.catalog_publishable, "publishable"), (reports.catalog_availability, "available"), (reports.catalog_approval, "approved"))]
    made = {r.object_id: r for r in reports.Inputs(spark, source).gold.snapshots.collect()}
    listed, want = defaultdict(dict), set()
    for object_id, product in checks[0]:
        listed[object_id][product] = "sellable" if all(c[object_id, product] for c in checks) else "blocked"
    for client, group in itertools.groupby(sorted(listed, key=lambda o: (made[o].client_key, made[o].generation)), lambda o: made[o].client_key):
        seen = defaultdict(list)
        for object_id in group:
            for product in {*seen, *listed[object_id]}:
                seen[product].append((listed[object_id].get(product, "missing"), made[object_id].generation))
        for product, states in seen.items():
            for status, run in itertools.groupby(states, lambda s: s[0]):
                run = list(run)
                want.add((client, product, run[0][1], status, len(run)))
    found = history.catalog_history(spark, source).collect()
    assert {(r.client_key, r.product_key, r.generation, r.status, r.snapshots) for r in found} == want and len(found) == len(want) > 0


def test_follower_growth_looks_back_thirty_days(spark):
    draw, start = random.Random(5), dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("a", "ig", start.replace(month=m, day=d), n) for m, d, n in ((3, 1, 100), (3, 20, 130), (4, 5, 150))]
    for client, platform in (("b", "ig"), ("b", "tiktok"), ("c", "ig")):
        hours = sorted(draw.sample(range(0, 24 * 400, 24 if client == "b" else 240), 35))
        rows += [(client, platform, start + dt.timedelta(hours=h), draw.choice((0, -1, None, *range(1, 60)))) for h in hours]
    known = [r for r in rows if r[3] and r[3] > 0]

    def earlier(row):
        older = [r for r in known if r[:2] == row[:2] and r[2] <= row[2] - dt.timedelta(days=30)]
        return max(older, key=lambda r: r[2])[3] if older else None

    want = {(*r[:2], int(r[2].timestamp()), r[3], earlier(r), None if earlier(r) is None else r[3] - earlier(r)) for r in known}
    found = social.follower_growth(spark.createDataFrame(rows, "client_key string, platform string, fetched_at timestamp, followers bigint"))
    got = found.withColumn("fetched_at", F.unix_seconds("fetched_at")).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert [r.followers_net_30d for r in got if r.client_key == "a" and r.followers == 150] == [50]


def test_scores_are_compared_with_later_arrears(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    bad = {(r.client_key, r.month) for r in reports.new_arrears(spark, source).collect()}
    until = {}
    for r in reports.Inputs(spark, source).gold.accepted("bcra").select("client_key", F.explode("doc.historicas.periodos.periodo").alias("p")).collect():
        if r.p and len(r.p) == 6 and r.p.isdigit():
            until[r.client_key] = max(until.get(r.client_key, 0), int(r.p[:4]) * 12 + int(r.p[4:]))
    scores = [r for r in history.score_history(spark, source).collect() if r.score is not None]
    for horizon in (3, 12):
        want = defaultdict(lambda: [0, 0])
        for r in scores:
            first = r.as_of.year * 12 + r.as_of.month
            if until.get(r.client_key, 0) >= first + horizon - 1:
                band = want[min((r.score - 1) // 100, 9) * 100 + 1]
                band[0] += 1
                band[1] += any(c == r.client_key and first <= m.year * 12 + m.month < first + horizon for c, m in bad)
        found = history.score_backtest(spark, source, horizon).collect()
        assert {r.band: [r.observations, r.turned_bad] for r in found} == want and want
        assert all(r.bad_share == r.turned_bad / r.observations for r in found)


def test_requests_see_the_gold_of_their_moment(spark, tmp_path):
    jan = dt.datetime(2025, 1, 10)
    rows = [upload(spark, 1, "a", "tiendanube", jan, orders((1, "2025-01-05", 9_000_000))),
            upload(spark, 2, "a", "instagram", jan, {"metrics": {"followers_count": 90_000}, "fetched_at": "2025-01-10T00:00:00Z"}),
            upload(spark, 3, "b", "tiendanube", jan, orders((1, "2025-01-05", 1)))]
    day = [dt.datetime(2025, 6, 15, hour) for hour in range(8)]
    asked = [request(10, "a", "score", day[0]), request(9, "a", "refresh", day[1], "tn"), request(8, "a", "score", day[2]),
             request(7, "a", "refresh", day[3], "tn"), request(6, "a", "refresh", day[4]), request(5, "a", "score", day[5]),
             request(4, "b", "score", day[6]), request(3, "a", "other", day[6]), request(10, "a", "score", day[0])]
    folder, store = write(spark, tmp_path / "in", rows, asked), str(tmp_path / "store")

    def serve():
        got = serving.serve_requests(spark, folder, store).collect()
        assert len(got) == len({r.request_id for r in got})
        return {r.request_id: (r.processed, r.score) for r in got}

    one = serve()
    assert set(one) == {10, 9, 8, 7, 6, 5, 4}
    assert one[10] == one[4] == ([], None)
    assert one[9][0] == ["tn"] and one[9][1] > 0 and one[8] == ([], one[9][1])
    assert one[7] == ([], 0)
    taken = [p for processed, _ in one.values() for p in processed]
    assert len(taken) == len(set(taken)) and one[5] == ([], one[6][1] if one[6][0] else one[9][1])
    assert [tuple(r) for r in jobs.stored_scores(spark, store).select("client_key", "score").collect()] == [("a", one[5][1])]
    stored = files(store)
    assert serve() == one and files(store) == stored
    # New requests are served on the stored state.
    rows.append(upload(spark, 4, "a", "tiendanube", dt.datetime(2025, 2, 10), orders((2, "2025-02-05", 30_000_000))))
    write(spark, tmp_path / "in", rows, [*asked, request(11, "a", "score", day[6]), request(12, "a", "refresh", day[7])])
    two = serve()
    assert {k: v for k, v in two.items() if k < 11} == one
    assert two[11] == one[5] and two[12][0] == ["tn"] and two[12][1] > one[5][1]


def test_a_single_refresh_is_served_like_an_incremental_one(spark, data_dir, tmp_path):
    source, folder = os.path.join(data_dir, "sf0.001"), str(tmp_path / "in")
    for name in ("ga_daily", "snapshot_objects", "snapshot_cursor"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    asked = spark.read.parquet(f"{source}/run_requests.parquet")
    last = asked.where("entry = 'refresh'").groupBy("client_key").agg(F.max_by(F.struct(*asked.columns), F.struct("requested_at", "request_id")).alias("r"))
    last.select("r.*").write.parquet(f"{folder}/run_requests.parquet")
    want = {r.client_key: (r.processed, r.score) for r in jobs.incremental_refresh(spark, folder, str(tmp_path / "one")).collect()}
    assert {r.client_key: (r.processed, r.score) for r in serving.serve_requests(spark, folder, str(tmp_path / "two")).collect()} == want and want
