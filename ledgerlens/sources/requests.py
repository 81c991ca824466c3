"""Refresh and score requests: argument parsing and request selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import PLATFORMS

EMPTY_ARGUMENTS = ("", "[]", "null", "None")
_TRIM = r"^\s+|\s+$"


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, _TRIM, "")


def parse_platform_argument(text: Column) -> Column:
    """The platforms a refresh asks for, as an array; NULL means "detect".

    NULL, '', '[]', 'null' and 'None' mean detect.  A JSON list gives its
    non-blank elements, a JSON string gives itself, and any other text is
    split on commas.  Names other than the seven logical platforms (case
    matters) are dropped, keeping order and repeats; an all-invalid list is
    an empty array, meaning nothing to do.
    """
    t = _trim(text)
    is_json = F.try_parse_json(t).isNotNull()
    as_list = F.when(is_json & t.startswith("["), F.from_json(t, "array<string>"))
    as_string = F.when(is_json & t.startswith('"'), F.array(F.from_json(F.concat(F.lit("["), t, F.lit("]")),
                                                                        "array<string>")[0]))
    pieces = F.coalesce(as_list, as_string, F.split(t, ","))
    items = F.filter(F.transform(pieces, _trim), lambda x: x.isNotNull() & (x != ""))
    valid = F.filter(items, lambda x: x.isin(*PLATFORMS))
    return (
        F.when(text.isNull() | t.isin(*EMPTY_ARGUMENTS), F.lit(None).cast("array<string>"))
        .when(F.size(items) == 0, F.lit(None).cast("array<string>"))
        .otherwise(valid)
    )


def latest_refresh_per_client(requests: DataFrame) -> DataFrame:
    """One refresh request per client: the latest requested_at, then the greatest request_id."""
    r = requests.where(F.col("entry") == "refresh").dropDuplicates(["request_id"])
    best = F.max_by(F.struct(*r.columns), F.struct("requested_at", "request_id"))
    return r.groupBy("client_key").agg(best.alias("r")).select("r.*")


def last_by(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The last row per key by ``order`` (a windowed top-1)."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
