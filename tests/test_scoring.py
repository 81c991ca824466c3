"""Scoring model on hand-worked cases (inputs made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.operators import panel, scoring
from ledgerlens.plans.context import client_scope

MONTH = dt.date(2025, 6, 1)
PANEL_SCHEMA = (
    "scope_id string, client_key string, month date, purchase_revenue double, purchases bigint, "
    "user_conv_rate double, cost_meta double, cost_google double"
)


def _month_m(spark, client="m"):
    # Month M: sub-scores 0.5 for sales, ROAS and conversion, 1/3 for CAC.
    return spark.createDataFrame([(client, client, MONTH, 12_500_000.0, 625, 0.0055, 6_250_000.0, 0.0)],
                                 PANEL_SCHEMA)


def _scope(spark, client="m", rrss="renormalize", blend="split", followers=None, engagement=None):
    clients = spark.createDataFrame([(client,)], "client_key string")
    return (client_scope(clients, rrss_policy=rrss, blend_policy=blend)
            .withColumn("followers_override", F.lit(followers).cast("bigint"))
            .withColumn("engagement_override", F.lit(engagement).cast("double")))


def _empty_ig(spark):
    return spark.createDataFrame([], "client_key string, fetched_at timestamp, followers bigint, "
                                     "engagement_rate double")


def _tt(spark, client="m", tt01=None):
    return spark.createDataFrame([] if tt01 is None else [(client, False, tt01)],
                                 "client_key string, capped boolean, tt01 double")


def _base(spark, panel_df, scope, ig=None, tt=None):
    scored = scoring.subscores(panel_df)
    social = scoring.social_parts(scope, ig if ig is not None else _empty_ig(spark),
                                  tt if tt is not None else _tt(spark))
    return scoring.base_score(scored, social, scope).first(), social.first()


def test_month_m_subscores(spark):
    r = scoring.subscores(_month_m(spark)).first()
    assert (r.sales_score, r.roas_score, round(r.conversion_score, 9)) == (0.5, 0.5, 0.5)
    assert abs(r.cac_score - 1 / 3) < 1e-12 and r.cac == 10_000.0 and r.roas == 2.0


def test_base_scores_of_worked_cases(spark):
    b, _ = _base(spark, _month_m(spark), _scope(spark))
    assert round(b.base01, 6) == 0.4 and b.rows_used == 1
    b, _ = _base(spark, _month_m(spark), _scope(spark, rrss="neutral"))
    assert round(b.base01, 6) == 0.475
    b, s = _base(spark, _month_m(spark), _scope(spark, followers=999, engagement=0.05))
    assert round(s.ig01, 6) == 0.345388 and round(b.base01 * 1000) == 452
    b, s = _base(spark, _month_m(spark), _scope(spark, followers=999, engagement=0.05), tt=_tt(spark, tt01=0.489283))
    assert round(s.social01, 6) == 0.417336 or round(s.social01, 5) == 0.41734
    assert round(b.base01 * 1000) == 463
    zero = spark.createDataFrame([("z", "z", MONTH, 0.0, 0, 0.0, 0.0, 0.0)], PANEL_SCHEMA)
    b, _ = _base(spark, zero, _scope(spark, client="z"))
    assert round(b.base01, 6) == 0.15


def test_monthly_score_renormalises_without_instagram(spark):
    scope = _scope(spark)
    scored = scoring.subscores(_month_m(spark))
    social = scoring.social_parts(scope, _empty_ig(spark), _tt(spark))
    r = scoring.monthly_scores(scored, social).first()
    assert round(r.score01, 6) == 0.470588


def test_single_override_is_ignored_and_invalid_instagram_is_an_error(spark):
    ig = spark.createDataFrame([("m", dt.datetime(2025, 1, 1), 100, 0.1)],
                               "client_key string, fetched_at timestamp, followers bigint, engagement_rate double")
    s = scoring.instagram_inputs(_scope(spark, followers=5), ig).first()
    assert (s.followers, s.engagement, s.source) == (100, 0.1, "gold")
    bad = scoring.social_parts(_scope(spark, followers=10, engagement=3.0), ig, _tt(spark)).first()
    assert bad.ig_error == "engagement" and bad.ig01 is None


def test_tiktok_score_worked_case(spark):
    latest = spark.createDataFrame([("m", 0.075, 0.015, 0.01, 10.0, 1.0, True)],
                                   "client_key string, er_30d double, comment_rate_30d double, "
                                   "share_rate_30d double, views_per_follower double, consistency_score double, "
                                   "is_observable_30d boolean")
    g = scoring.tiktok_guardrails(scoring.tiktok_score(latest)).first()
    assert round(g.tt01, 6) == 0.489283 and not g.capped


def test_blend_policies(spark):
    df = spark.createDataFrame([(0.2, 0.6), (None, 0.6), (None, None)], "ig double, tt double")

    def run(blend, rrss):
        return [r[0] for r in df.select(scoring.blend_columns(F.col("ig"), F.col("tt"), F.lit(blend),
                                                              F.lit(rrss))).collect()]

    assert [round(x, 6) for x in run("split", "renormalize")] == [0.4, 0.6, 0.0]
    assert run("best", "renormalize") == [0.6, 0.6, 0.0]
    assert run("ig_only", "neutral") == [0.2, 0.5, 0.5]
    assert run("tt_only", "zero") == [0.6, 0.6, 0.0]


def test_overlay_blend_caps_and_final(spark):
    df = spark.createDataFrame([(0.40, None, 0.19, ["bcra_high_risk"]), (0.85, None, 0.19, ["bcra_high_risk"]),
                                (0.50, 0.77, None, []), (None, 0.5, 0.5, ["bcra_critical"])],
                               "b double, m double, r double, f array<string>")
    blended = scoring.overlay_blend_columns(F.col("b"), F.col("m"), F.col("r"))
    capped, cap = scoring.risk_cap_columns(blended, F.col("f"))
    rows = df.select(blended.alias("x"), capped.alias("c"), cap.alias("cap")).collect()
    assert round(rows[0].x, 6) == 0.384022 and round(rows[0].c * 1000) == 384
    assert rows[1].c == 0.55 and rows[1].cap == 0.55
    assert round(rows[2].x, 6) == round((0.5 * 0.85 + 0.77 * 0.08) / 0.93, 6)
    assert rows[3].c is None


class _Facts:
    """Monthly facts given directly, for panel rules."""

    def __init__(self, sales, ga, ads):
        self.sales, self._ga, self.ads = sales, ga, ads

    def analytics(self):
        return self._ga


def test_panel_revenue_rules(spark):
    sales = spark.createDataFrame([("a", MONTH, 0.0, 0)], "client_key string, month date, purchase_revenue double, "
                                                          "purchases bigint")
    ga = spark.createDataFrame(
        [("a", MONTH, 10, 3, 900.0, 0.3, True), ("b", MONTH, 10, 3, 900.0, 0.3, True),
         ("c", MONTH, 10, 3, 0.0, 0.3, True), ("c", dt.date(2019, 1, 1), 10, 3, 0.0, 0.3, True)],
        "client_key string, month date, sessions bigint, transactions bigint, ga_revenue double, ucr double, "
        "bounded boolean")
    ads = spark.createDataFrame([("c", None, 5.0)], "client_key string, month date, cost_meta double")
    facts = _Facts(sales, ga, ads)
    scope = spark.createDataFrame([(c, c, dt.date(2024, 1, 1), 100.0) for c in "abc"],
                                  "scope_id string, client_key string, bound date, ga_fallback_aov double")
    got = {(r.client_key, r.month): (r.purchase_revenue, r.purchases, r.cost_meta)
           for r in panel.monthly_panel(facts, scope).collect()}
    assert got == {("a", MONTH): (0.0, 0, 0.0), ("b", MONTH): (900.0, 3, 0.0), ("c", MONTH): (300.0, 3, 0.0),
                   ("c", None): (0.0, 0, 0.0)}
