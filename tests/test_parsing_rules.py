"""How loosely typed payload values are read; every payload here is made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlens.functions.normalize import written_date_readable
from ledgerlens.operators import catalog, commerce
from ledgerlens.operators.quarantine import accepted_platform, parse_all_platforms
from tests.conftest import make_objects, snap_path


def verdicts(spark, folder, bodies):
    rows = [(k, snap_path("a", folder), k, body) for k, body in enumerate(bodies)]
    found = {r.object_id: r.accepted for r in parse_all_platforms(make_objects(spark, rows)).collect()}
    return [found[k] for k in range(len(bodies))]


def test_integers_are_told_apart_by_their_json_type(spark):
    values = {"12.7": True, '"12.0"': False, '"12"': True, '"\\t-12 "': True, '""': True, "null": True, "1e3": True, "true": False, '"x"': False}
    assert verdicts(spark, "ig", [f'{{"followers": {v}}}' for v in values]) == list(values.values())
    assert verdicts(spark, "tiktok", [f'{{"videos": [{{"views": {v}}}]}}' for v in values]) == list(values.values())
    assert verdicts(spark, "bcra", [f'{{"historicas": {{"periodos": [{{"periodo": "202401", "entidades": [{{"situacion": {v}}}]}}]}}}}'
                                    for v in values]) == list(values.values())


def test_amounts_may_have_white_space_of_any_kind(spark):
    bodies = ['{"ventas": [{"created_at": "2024-01-02", "total": "\\t1.5\\u00a0"}]}', '{"ventas": [{"created_at": "2024-01-02", "total": "1,5"}]}']
    assert verdicts(spark, "tiendanube", bodies) == [True, False]
    acc = accepted_platform(make_objects(spark, [(1, snap_path("a", "tiendanube"), 1, bodies[0])]), "tn")
    assert commerce.store_orders(acc).first().total == 1.5


@pytest.mark.parametrize("text, readable", [("", True), (None, True), (" ", False), ("\t", False), ("2024-01-02", True), ("N/D", False)])
def test_only_the_empty_text_is_a_readable_absence(spark, text, readable):
    assert spark.createDataFrame([(text,)], "t string").select(written_date_readable("t")).first()[0] is readable
    assert verdicts(spark, "tiendanube", [{"ventas": [{"created_at": text}]}]) == [readable]


def test_the_last_of_repeated_keys_counts(spark):
    ga = '{"series": {"daily": [{"date": "20240101", "sessions": 1, "sessions": 9, "transactions": 0, "purchaseRevenue": 0}]}}'
    acc = accepted_platform(make_objects(spark, [(1, snap_path("a", "ga"), 1, ga)]), "ga")
    assert commerce.ga_monthly(acc).first().sessions == 9
    order = '[{{"created_at": "2024-01-0{0}", "total": {0}}}]'
    tn = f'{{"ventas_diarias": {{"2024-01-01": {order.format(1)}, "2024-01-01": {order.format(2)}}}}}'
    acc = accepted_platform(make_objects(spark, [(1, snap_path("a", "tiendanube"), 1, tn)]), "tn")
    assert [(r.order_date, r.total) for r in commerce.store_orders(acc).collect()] == [(dt.date(2024, 1, 2), 2.0)]


def test_catalogs_are_read_product_by_product(spark):
    """No plan turns a whole catalog into one Variant, which has a size limit."""
    body = '{"metrics": {"products": {"products": [{"id": 7, "offerId": "x", "source": "feed"}, "odd", null, {"id": "8"}]}}}'
    products = catalog.catalog_products(accepted_platform(make_objects(spark, [(1, snap_path("a", "merchant"), 1, body)]), "merchant"))
    assert [tuple(r) for r in products.orderBy("position").select("position", "source", "offer_id", "id").collect()] == [
        (0, "feed", "x", "7"), (1, None, None, None), (2, None, None, None), (3, None, None, "8")]
    plan = products._jdf.queryExecution().optimizedPlan().toString()
    assert "parse_json(content" not in plan.lower()
