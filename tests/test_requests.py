import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.sources.requests import latest_refresh_per_client, parse_platform_argument


def test_platform_argument_forms(spark):
    cases = {
        None: None,
        "": None,
        "  []  ": None,
        "null": None,
        "None": None,
        "tn, ga ,,meta-ads": ["tn", "ga", "meta-ads"],
        '["ig", " bcra ", "", "shopify"]': ["ig", "bcra"],
        '"tiktok"': ["tiktok"],
        "TN,tn,tn": ["tn", "tn"],
        "shopify, TikTok": [],
        '[" "]': None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.p for r in df.select("t", parse_platform_argument(F.col("t")).alias("p")).collect()}
    assert got == cases


def test_latest_refresh_request_per_client(spark):
    t = dt.datetime(2026, 1, 2)
    rows = [(1, "a", t, "refresh", None), (2, "a", t, "refresh", "tn"), (2, "a", t, "refresh", "tn"),
            (3, "a", t - dt.timedelta(hours=1), "refresh", "ga"), (4, "a", t + dt.timedelta(hours=1), "score", None),
            (5, "b", t, "refresh", "ig")]
    df = spark.createDataFrame(rows, "request_id bigint, client_key string, requested_at timestamp, entry string, "
                                     "platforms string")
    got = {r.client_key: r.request_id for r in latest_refresh_per_client(df).collect()}
    assert got == {"a": 2, "b": 5}
