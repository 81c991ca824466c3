import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.functions.math import ratio_signed_infinity, score_1000
from ledgerlens.functions.normalize import (
    is_decimal,
    is_integer,
    lenient_double,
    lenient_long,
    period_month,
    utc_instant,
    written_date,
)


def _one(spark, expr, value, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_written_date_keeps_the_written_day(spark):
    cases = {
        "2024-01-31T23:30:00-03:00": dt.date(2024, 1, 31),
        "2024-05-02T02:21:10Z": dt.date(2024, 5, 2),
        "2024-05-02T02:21:10.000Z": dt.date(2024, 5, 2),
        "2024-06-03T06:06:00+0000": dt.date(2024, 6, 3),
        "2024-05-04 20:05:06": dt.date(2024, 5, 4),
        "20240502": dt.date(2024, 5, 2),
        "Thu, 02 May 2024 10:00:00 -0300": dt.date(2024, 5, 2),
        " 2024-05-04 ": dt.date(2024, 5, 4),
        "": None,
        "20241340": None,
        "2024-03": None,
        "N/D": None,
    }
    for text, want in cases.items():
        assert _one(spark, written_date, text) == want, text


def test_utc_instant(spark):
    cases = {
        "2024-01-31T23:30:00-03:00": dt.datetime(2024, 2, 1, 2, 30),
        "2024-06-03T06:06:00+0000": dt.datetime(2024, 6, 3, 6, 6),
        "2024-06-03T06:06:00Z": dt.datetime(2024, 6, 3, 6, 6),
        "2024-06-03 06:06:00": dt.datetime(2024, 6, 3, 6, 6),
        "2024-06-03": dt.datetime(2024, 6, 3),
        "1719598528": None,
        "": None,
        "yesterday": None,
    }
    for text, want in cases.items():
        assert _one(spark, utc_instant, text) == want, text


def test_period_month(spark):
    assert _one(spark, period_month, "202401") == dt.date(2024, 1, 1)
    assert _one(spark, period_month, "2024011") == dt.date(2024, 1, 1)
    assert _one(spark, period_month, "20241") is None
    assert _one(spark, period_month, "202413") is None
    assert _one(spark, period_month, "2024AB") is None


def test_numbers(spark):
    assert _one(spark, lenient_double, "1.5") == 1.5
    assert _one(spark, lenient_double, "(not set)") == 0.0
    assert _one(spark, lenient_double, "NaN") == 0.0
    assert _one(spark, lenient_double, None) == 0.0
    assert _one(spark, lenient_long, "12.0") == 12
    assert _one(spark, is_decimal, "1.234,50") is False
    assert _one(spark, is_integer, "12.5k") is False
    assert _one(spark, is_integer, "12") is True
    assert _one(spark, is_integer, "3:15") is False


def test_signed_infinity_and_final_scale(spark):
    df = spark.createDataFrame([(5.0, 0.0), (0.0, 0.0), (-1.0, 0.0), (1.0, 4.0)], "n double, d double")
    got = [r[0] for r in df.select(ratio_signed_infinity("n", "d")).collect()]
    assert got == [float("inf"), 0.0, float("-inf"), 0.25]
    s = spark.createDataFrame([(0.384022,), (0.0002,), (None,), (0.0025,), (0.0035,), (2.0,)], "x double")
    assert [r[0] for r in s.select(score_1000("x")).collect()] == [384, 1, None, 2, 4, 1000]
