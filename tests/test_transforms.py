"""Platform transforms on small payloads built here (all made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.operators import bureau, catalog, commerce, social
from ledgerlens.operators.quarantine import accepted_platform, parse_all_platforms
from ledgerlens.sources import snapshots as snaps

from .conftest import make_objects, snap_path


def _acc(spark, rows, platform):
    return accepted_platform(make_objects(spark, rows), platform)


def test_paths_live_and_detection(spark):
    rows = [
        (1, snap_path("a@x", "ig"), 10, {"followers": 1}),
        (2, snap_path("a@x", "instagram"), 30, {"followers": 2}),
        (3, snap_path("a@x", "ig"), 20, "not json"),
        (4, snap_path("b@x", "instagram"), 5, {}),
        (5, "landing/b@x/shopify/snapshot-latest.json", 7, {}),
        (6, "landing/b@x/tiendanube/snapshot-latest.json.tmp", 8, "{"),
        (7, "other/b@x/ga/snapshot-latest.json", 9, {}),
        (8, "landing/c@x", 9, {}),
        (9, snap_path("b@x", "TikTok"), 9, {}),
    ]
    objs = make_objects(spark, rows)
    scan = {r.object_id: r for r in snaps.snapshot_scan(objs).collect()}
    assert scan[1].is_snapshot and scan[1].is_json_object
    assert not scan[3].is_json_object
    assert not scan[5].is_snapshot and not scan[6].is_snapshot and not scan[9].is_snapshot
    assert scan[7].client_key is None and scan[8].client_key is None
    live = {(r.client_key, r.platform): r for r in snaps.resolve_live(snaps.snapshot_paths(objs)).collect()}
    # ig wins over instagram whenever any generation exists there, even a broken one.
    assert live[("a@x", "ig")].object_id == 3
    assert live[("b@x", "ig")].object_id == 4
    det = {r.client_key: r.platforms for r in snaps.detect_platforms(snaps.snapshot_paths(objs)).collect()}
    assert det == {"a@x": ["ig"], "b@x": ["ig"]}
    routes = {r.object_id: r.route for r in snaps.platform_route(objs).collect()}
    assert routes[2] == "ig" and routes[5] == "unrouted" and routes[9] == "unrouted"


def test_changed_snapshots_equality_not_order(spark):
    objs = make_objects(spark, [
        (1, snap_path("a", "ga"), 100, {}), (2, snap_path("b", "ga"), 200, {}),
        (3, snap_path("c", "ga"), 300, {}), (4, snap_path("d", "tiendanube"), 400, {}),
    ])
    cursor = spark.createDataFrame(
        [("a", "ga", "100", None), ("b", "ga", "999", None), ("b", "ga", None, None),
         ("d", "tiendanube", "400", None)],
        "client_key string, platform string, last_generation string, last_updated timestamp",
    )
    live = snaps.resolve_live(snaps.snapshot_paths(objs))
    got = {(r.client_key, r.platform): r.reason for r in snaps.changed_snapshots(live, cursor).collect()}
    assert got == {("b", "ga"): "differs", ("c", "ga"): "no_cursor", ("d", "tn"): "no_cursor"}


def test_quarantine_rejects_only_the_bad_snapshot(spark):
    good = {"ventas": [{"created_at": "2024-01-31T23:30:00-03:00", "total": "100", "currency": "ARS"}]}
    rows = [
        (1, snap_path("a", "tiendanube"), 1, good),
        (2, snap_path("a", "tiendanube"), 2, {"ventas": [{"created_at": "2024-01-02", "total": "1.234,50"}]}),
        (3, snap_path("a", "tiendanube"), 3, "[" + '{"ventas": []}' + "]"),
        (4, snap_path("a", "ga"), 4, {"series": {"daily": [{"date": "2024-01-02", "sessions": 1,
                                                            "transactions": 1, "purchaseRevenue": 1}]}}),
        (5, snap_path("a", "ga"), 5, {"series": {"daily": [{"date": "20240102", "sessions": 1}]}}),
        (6, snap_path("a", "ig"), 6, {"media_count": "12.5k"}),
        (7, snap_path("a", "bcra"), 7, {"historicas": {"periodos": [{"entidades": []}]}}),
        (8, snap_path("a", "tiktok"), 8, {"videos": [{"id": "v", "duration": "3:15"}]}),
        (9, snap_path("a", "meta-ads"), 9, {"metrics": [{"months": [{"month": "2024-03"}]}]}),
        (10, snap_path("a", "ig"), 10, '{"fetched_at": "x", "fetched_at": "2024-01-01T00:00:00Z"}'),
        (11, snap_path("a", "merchant"), 11, ""),
    ]
    got = {r.object_id: r.accepted for r in parse_all_platforms(make_objects(spark, rows)).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False, 5: False, 6: False, 7: False, 8: False, 9: False,
                   10: True, 11: False}


def test_store_orders_and_monthly_sales(spark):
    body = {"ventas": [], "ventas_diarias": {
        "2024-01-31": [{"created_at": "2024-01-31T23:30:00-03:00", "total": "100", "subtotal": 90,
                        "discount": "5", "discount_gateway": 1, "payment_status": "PAID", "currency": ""}],
        "2024-02-01": None,
        "2024-02-02": [{"created_at": "20240202", "total": 50, "payment_status": "Paid ", "currency": "ars"},
                       {"created_at": "", "total": 7}],
    }}
    acc = _acc(spark, [(1, snap_path("a", "tiendanube"), 1, body)], "tn")
    orders = commerce.store_orders(acc).orderBy("order_date").collect()
    assert [(o.month, o.currency, o.total, o.discount, o.paid) for o in orders] == [
        (dt.date(2024, 1, 1), "NA", 100.0, 6.0, True), (dt.date(2024, 2, 1), "ars", 50.0, 0.0, False)]
    monthly = commerce.store_sales_monthly(commerce.store_orders(acc)).collect()
    assert sorted((m.month, m.orders, m.paid) for m in monthly) == [
        (dt.date(2024, 1, 1), 1, 1), (dt.date(2024, 2, 1), 1, 0)]


def test_ads_and_ga(spark):
    ads = {"metrics": [{"campaign_id": "c1", "months": [
        {"month": "2024-01-31", "days": [{"spend": "10.5", "clicks": 5, "impressions": 0},
                                         {"spend": "", "clicks": "1"}]},
        {"month": "2024-02-01"}]}, {"campaign_id": "c2", "months": []}]}
    rows = commerce.ads_efficiency(commerce.ads_monthly(_acc(spark, [(1, snap_path("a", "meta-ads"), 1, ads)],
                                                              "meta-ads"))).orderBy("month_pos").collect()
    assert [(r.month, r.spend, r.clicks, r.ctr) for r in rows] == [
        (dt.date(2024, 1, 31), 10.5, 6, float("inf")), (dt.date(2024, 2, 1), 0.0, 0, 0.0)]
    ga = {"series": {"daily": [
        {"date": "20240101", "sessions": "100", "transactions": 2, "purchaseRevenue": "(not set)"},
        {"date": "20240115xx", "sessions": 50, "transactions": None, "purchaseRevenue": 30.0}]}}
    g = commerce.ga_monthly(_acc(spark, [(1, snap_path("a", "ga"), 1, ga)], "ga")).first()
    assert (g.month, g.sessions, g.transactions, g.purchaseRevenue) == (dt.date(2024, 1, 1), 150, 2, 30.0)
    assert g.averagePurchaseRevenue == 15.0 and abs(g.purchaseConversionRate - 2 / 150) < 1e-12


def test_tiktok_rollup_worked_case(spark):
    t0 = dt.datetime(2024, 6, 1)
    videos = [{"id": f"v{i}", "create_time": (t0 + dt.timedelta(days=10 * i)).strftime("%Y-%m-%dT%H:%M:%SZ"),
               "view_count": 1000, "like_count": "50", "comment_count": 15, "share_count": 10} for i in range(3)]
    videos.append({"video_id": "old", "publish_time": "2024-01-01T00:00:00Z", "views": 5})
    videos.append({"id": "epoch", "create_time": "1719598528", "views": 5})
    body = {"fetched_at": "2024-06-21T00:00:00Z", "user_stats": {"follower_count": 0, "followers": "300"},
            "user_info": {"openId": "o1"}, "videos": videos}
    acc = _acc(spark, [(1, snap_path("a", "tiktok"), 1, body)], "tiktok")
    r = social.tiktok_rollup_30d(acc).first()
    assert (r.videos_last_30d, r.views_30d, r.followers, r.open_id) == (3, 3000, 300, "o1")
    assert abs(r.er_30d - 0.075) < 1e-12 and r.consistency_score == 1.0 and r.is_observable_30d
    assert r.views_per_follower == 10.0


def test_gap_consistency_cases(spark):
    day = 86_400_000_000
    df = spark.createDataFrame([([0, day, 4 * day],), ([0, day],), ([5, 5, 5],), ([],)], "ts array<bigint>")
    got = [r[0] for r in df.select(social.gap_consistency(F.col("ts"))).collect()]
    assert got == [0.5, 0.0, 0.0, 0.0]


def test_bureau_window_and_score(spark):
    body = {"historicas": {"periodos": [
        {"periodo": "202412", "entidades": [{"entidad": "X", "situacion": "2"}]},
        {"periodo": 202401, "entidades": [{"entidad": "Y", "situacion": 3}]},
        {"periodo": "202312", "entidades": [{"entidad": "Z", "situacion": 5}]},
    ]}}
    empty = {"historicas": {"periodos": []}}
    acc = _acc(spark, [(1, snap_path("a", "bcra"), 1, body), (2, snap_path("b", "bcra"), 2, empty)], "bcra")
    m = {r.object_id: r for r in bureau.bureau_metrics(acc).collect()}
    assert set(m) == {1}
    assert (m[1].worst_situation_12m, m[1].months_bad_12m, m[1].entity_count_12m) == (3, 1, 2)
    f = {r.object_id: r for r in bureau.bureau_features(acc).collect()}
    assert f[1].periods_considered == ["202401", "202412"] and f[1].as_of_month == "202412"
    assert (f[2].worst_situation_12m, f[2].entity_count_12m, f[2].periods_considered) == (None, 0, [])
    s = spark.createDataFrame([(4, 3), (None, None), (5, 0), (1, None)], "w bigint, b bigint")
    score, flags = bureau.bureau_score_columns(F.col("w"), F.col("b"))
    got = [(None if r[0] is None else round(r[0], 6), r[1]) for r in s.select(score, flags).collect()]
    assert got == [(0.19, ["bcra_high_risk"]), (None, ["bcra_missing"]), (0.0, ["bcra_critical"]), (1.0, [])]


def _item(offer, availability, source="feed", price=("10", "ARS"), issues=None):
    p = {"offerId": offer, "id": "id-" + offer, "source": source, "title": "T", "link": "L", "imageLink": "I",
         "availability": availability}
    if price is not None:
        p["price"] = {"value": price[0], "currency": price[1]}
    if issues:
        p["issues"] = issues
    return p


def test_catalog_health_and_overlay_worked_case(spark):
    items = [_item("A", "in stock"), _item("A", "out of stock"), _item("B", "preorder"),
             _item("C", "in stock", issues=[{"severity": "ERROR"}]), _item("D", "in stock", source="api", price=None)]
    body = {"endDate": "2025-04-17", "metrics": {"products": {"products": items}}}
    acc = _acc(spark, [(1, snap_path("a", "merchant"), 1, body)], "merchant")
    docs = acc
    checks = catalog.product_checks(catalog.catalog_dedup(catalog.catalog_products(docs)))
    h = catalog.catalog_metrics(docs, checks).first()
    assert h.n_products == 3 and abs(h.product_status_ok_share - 2 / 3) < 1e-12
    assert (h.inventory_score, h.in_stock_share, h.as_of_date) == (0.75, 0.5, dt.date(2025, 4, 17))
    assert abs(h.merchant_basic - 0.6875) < 1e-12
    o = catalog.catalog_overlay(docs).first()
    assert (o.n_products, round(o.ok_share, 6), round(o.inventory_score, 6), round(o.in_stock_share, 6)) == (
        5, 0.8, 0.7, 0.6)
    assert round(o.merchant01, 6) == 0.77 and o.flags == []


def test_catalog_product_list_shapes_and_truthiness(spark):
    p = _item("A", "in stock")
    shapes = {
        1: {"metrics": {"products": {"items": [p, p]}}},
        2: {"metrics": {"products": [p]}},
        3: {"metrics": {"products": None}, "items": [p, p, p]},
        4: {"metrics": {}, "products": [p]},
        5: {"products": [p]},
        6: {"metrics": {"products": {"products": [], "items": [p]}}},
    }
    rows = [(k, snap_path(f"c{k}", "merchant"), k, v) for k, v in shapes.items()]
    docs = _acc(spark, rows, "merchant")
    counts = {r.object_id: r["count"] for r in catalog.catalog_products(docs).groupBy("object_id").count().collect()}
    assert counts == {1: 2, 2: 1, 3: 3, 6: 1}
    prices = {1: ("0", "ARS"), 2: (0, "ARS"), 3: ("", "ARS"), 4: ("5", ""), 5: (False, "ARS"), 6: (1.5, "ARS")}
    rows = [(k, snap_path(f"p{k}", "merchant"), k, {"metrics": {"products": {"products": [
        _item("A", "in stock", price=v)]}}}) for k, v in prices.items()]
    docs = _acc(spark, rows, "merchant")
    pub = {r.object_id: r.publishable
           for r in catalog.product_checks(catalog.catalog_dedup(catalog.catalog_products(docs))).collect()}
    assert pub == {1: True, 2: False, 3: False, 4: False, 5: False, 6: True}


def test_catalog_approval(spark):
    def item(dests=None, statuses=None):
        p = _item("A", "in stock")
        if dests is not None:
            p["destinations"] = dests
        if statuses is not None:
            p["destinationStatuses"] = statuses
        return p

    cases = {
        1: item(statuses=[{"approved": False}]),
        2: item(statuses=[{"approved": "false"}]),
        3: item(statuses=[], dests=[{"status": "Disapproved"}]),
        4: item(statuses=[{"status": "approved"}], dests=[{"approved": False}]),
        5: item(),
    }
    rows = [(k, snap_path(f"x{k}", "merchant"), k, {"metrics": {"products": {"products": [v]}}})
            for k, v in cases.items()]
    docs = _acc(spark, rows, "merchant")
    got = {r.object_id: r.approved
           for r in catalog.product_checks(catalog.catalog_dedup(catalog.catalog_products(docs))).collect()}
    assert got == {1: False, 2: True, 3: False, 4: True, 5: True}


def test_row_rollup_gaps_match_a_brute_force(spark):
    """Bucketed gap statistics equal a direct sort of each account's posts (made-up posts)."""
    import random
    import statistics

    rnd = random.Random(7)
    fetched = dt.datetime(2024, 2, 5)
    posts = []
    for acct in ("a", "b", "c"):
        n = {"a": 200, "b": 2, "c": 0}[acct]
        for _ in range(n):
            ts = fetched - dt.timedelta(seconds=rnd.randint(0, 35 * 86400))
            posts.append((acct, ts, rnd.randint(0, 50), 1))
    posts.append(("a", posts[0][1], 5, 1))
    videos = spark.createDataFrame(posts, "client_key string, publish_ts timestamp, views bigint, likes bigint") \
        .withColumn("comments", F.lit(0)).withColumn("shares", F.lit(0))
    accounts = spark.createDataFrame([(a, fetched, 300) for a in "abc"],
                                     "client_key string, fetched_at timestamp, followers bigint")
    got = {r.client_key: r for r in social.rollup_from_video_rows(videos, accounts).collect()}
    for acct in "abc":
        ts = sorted(p[1] for p in posts if p[0] == acct and fetched - dt.timedelta(days=30) <= p[1] <= fetched)
        gaps = [(b - a).total_seconds() / 86400 for a, b in zip(ts, ts[1:])]
        if len(gaps) < 2 or statistics.fmean(gaps) == 0:
            want = 0.0
        else:
            want = min(1.0, max(0.0, 1 - statistics.pstdev(gaps) / statistics.fmean(gaps)))
        assert got[acct].videos_last_30d == len(ts)
        assert abs(got[acct].consistency_score - want) < 1e-9


def test_epoch_publish_times_are_opt_in(spark):
    body = {"fetched_at": "2024-06-28T00:00:00Z", "videos": [{"id": "e", "create_time": "1719446400", "views": 9}]}
    acc = _acc(spark, [(1, snap_path("a", "tiktok"), 1, body)], "tiktok")
    assert social.tiktok_videos(acc).first().publish_ts is None
    assert social.tiktok_videos(acc, epoch_seconds=True).first().publish_ts == dt.datetime(2024, 6, 27)
    assert social.tiktok_rollup_30d(acc, epoch_seconds=True).first().videos_last_30d == 1
