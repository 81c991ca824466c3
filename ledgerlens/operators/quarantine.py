"""Parse snapshot bodies and decide which ones their transform accepts.

A snapshot is rejected, with a reason, when its body is not one JSON object
or when a value the platform reads strictly is junk (an unreadable order
date, a non-numeric amount, a fractional count, ...).  A rejected snapshot
is kept in the output with its reason so that it can be quarantined; it
never stops the other snapshots, and its cursor is left where it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import PLATFORMS
from ledgerlens.functions.normalize import (
    is_empty,
    strict_integer_bad,
    strict_number_bad,
    written_date_readable,
)
from ledgerlens.schemas import ADS_DOUBLE_MEASURES, ADS_LONG_MEASURES, IG_COUNTERS, PAYLOAD_SCHEMAS, TIKTOK_COUNTERS
from ledgerlens.sources.snapshots import is_json_object, snapshot_paths

SNAPSHOT_COLUMNS = ("object_id", "client_key", "dir", "platform", "generation", "uploaded_at")


def store_order_list(doc: Column) -> Column:
    """Orders of a store payload: ``ventas`` when non-empty, else every ``ventas_diarias`` array."""
    daily = F.flatten(F.filter(F.map_values(doc["ventas_diarias"]), lambda a: a.isNotNull()))
    chosen = F.when(F.coalesce(F.size(doc["ventas"]), F.lit(0)) > 0, doc["ventas"]).otherwise(daily)
    return F.filter(chosen, lambda o: o.isNotNull())


def _any(arr: Column, pred) -> Column:
    return F.coalesce(F.exists(arr, pred), F.lit(False))


def _date_bad(c: Column) -> Column:
    return ~written_date_readable(c)


def _tn_reason(doc: Column) -> Column:
    orders = store_order_list(doc)
    amounts = ("total", "subtotal", "discount", "discount_gateway")
    return (
        F.when(_any(orders, lambda o: _date_bad(o["created_at"])), F.lit("tn: unreadable created_at"))
        .when(_any(orders, lambda o: _or(*[strict_number_bad(o[a]) for a in amounts])),
              F.lit("tn: amount is not a number"))
    )


def _or(*conds: Column) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return F.coalesce(out, F.lit(False))


def _ga_reason(doc: Column) -> Column:
    daily = doc["series"]["daily"]
    keys = ("date", "sessions", "transactions", "purchaseRevenue")

    def lacks(e):
        return e.isNull() | _or(*[~F.map_contains_key(e, k) for k in keys])

    def bad_date(e):
        d = F.substring(e["date"], 1, 8)
        return e["date"].isNull() | ~d.rlike(r"^[0-9]{8}$") | F.try_to_date(d, "yyyyMMdd").isNull()

    return (
        F.when(_any(daily, lacks), F.lit("ga: daily entry lacks a field"))
        .when(_any(daily, lambda e: F.coalesce(bad_date(e), F.lit(True))), F.lit("ga: invalid date"))
    )


def _ads_reason(doc: Column) -> Column:
    def day_bad(d):
        return _or(*[strict_number_bad(d[m]) for m in ADS_DOUBLE_MEASURES],
                   *[strict_integer_bad(d[m]) for m in ADS_LONG_MEASURES])

    return (
        F.when(_any(doc["metrics"], lambda c: _any(c["months"], lambda m: _date_bad(m["month"]))),
               F.lit("meta-ads: unreadable month"))
        .when(_any(doc["metrics"], lambda c: _any(c["months"], lambda m: _any(m["days"], day_bad))),
              F.lit("meta-ads: bad day measure"))
    )


def _ig_reason(doc: Column) -> Column:
    return (
        F.when(_or(*[strict_integer_bad(doc[c]) for c in IG_COUNTERS]), F.lit("ig: counter is not an integer"))
        .when(strict_number_bad(doc["engagementRate"]), F.lit("ig: engagementRate is not a number"))
    )


def _bcra_reason(doc: Column) -> Column:
    periods = doc["historicas"]["periodos"]
    has_periods = F.coalesce(F.size(periods), F.lit(0)) > 0
    return (
        F.when(has_periods & ~_any(periods, lambda p: p.isNotNull() & ~is_empty(p["periodo"])),
               F.lit("bcra: no period has periodo"))
        .when(_any(periods, lambda p: _any(p["entidades"], lambda e: strict_integer_bad(e["situacion"]))),
              F.lit("bcra: situacion is not an integer"))
    )


def _tiktok_reason(doc: Column) -> Column:
    aliases = [a for _, pair in TIKTOK_COUNTERS for a in pair]
    return F.when(_any(doc["videos"], lambda v: _or(*[strict_integer_bad(v[a]) for a in aliases])),
                  F.lit("tiktok: counter is not an integer"))


_REASONS = {
    "tn": _tn_reason,
    "ga": _ga_reason,
    "meta-ads": _ads_reason,
    "ig": _ig_reason,
    "bcra": _bcra_reason,
    "merchant": lambda doc: F.lit(None).cast("string"),
    "tiktok": _tiktok_reason,
}


def _last_values(m: Column) -> Column:
    """A map read from a JSON object with only the last value of each key."""
    return F.map_from_entries(F.map_entries(m))


def with_last_values(doc: Column, platform: str) -> Column:
    """A platform's document as read from JSON; where an object repeats a key, the last value counts.

    ``doc`` must be a column of its own: it is named more than once here, and a body is to be parsed only once.
    """
    if platform == "tn":
        return doc.withField("ventas_diarias", _last_values(doc["ventas_diarias"]))
    if platform == "ga":
        return doc.withField("series.daily", F.transform(doc["series"]["daily"], _last_values))
    if platform == "merchant":
        return doc.withField("metrics", _last_values(doc["metrics"]))
    return doc


def parse_platform(objects: DataFrame, platform: str) -> DataFrame:
    """Every snapshot generation of one platform with its parsed payload and verdict.

    Columns: the snapshot identity (``SNAPSHOT_COLUMNS``), ``doc`` (payload
    parsed with the platform's text-leaf schema), ``accepted`` and
    ``reason`` (NULL when accepted).
    """
    snaps = snapshot_paths(objects, (platform,))
    cols = [*SNAPSHOT_COLUMNS, "content"]
    parsed = (
        snaps.select(*cols)
        .withColumn("is_object", is_json_object(F.col("content")))
        .withColumn("doc", F.from_json("content", PAYLOAD_SCHEMAS[platform]))
        .withColumn("doc", with_last_values(F.col("doc"), platform))
    )
    reason = F.when(~F.col("is_object"), F.lit("not a JSON object")).otherwise(_REASONS[platform](F.col("doc")))
    out = parsed.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    return out.select(*SNAPSHOT_COLUMNS, "doc", "is_object", "accepted", "reason")


def accepted_platform(objects: DataFrame, platform: str) -> DataFrame:
    """Accepted snapshot generations of one platform (see ``parse_platform``)."""
    return parse_platform(objects, platform).where("accepted").drop("accepted", "reason")


def parse_all_platforms(objects: DataFrame, keep_docs: bool = False) -> DataFrame:
    """Verdict for every snapshot generation of every platform, in one scan of the objects.

    Each platform's payload is parsed only for its own rows (a CASE per
    platform), so the bodies are read once whatever the platform mix.  With
    ``keep_docs`` the parsed payloads stay as ``doc_<platform>`` columns
    (NULL for other platforms).
    """
    snaps = snapshot_paths(objects).select(*SNAPSHOT_COLUMNS, "content")
    parsed = snaps.withColumn("is_object", is_json_object(F.col("content")))
    parsed = parsed.withColumns({f"doc_{p}": F.when(F.col("platform") == p, F.from_json("content", PAYLOAD_SCHEMAS[p])) for p in PLATFORMS})
    parsed = parsed.withColumns({f"doc_{p}": with_last_values(F.col(f"doc_{p}"), p) for p in PLATFORMS})
    reason = F.when(~F.col("is_object"), F.lit("not a JSON object"))
    for p in PLATFORMS:
        reason = reason.when(F.col("platform") == p, _REASONS[p](F.col(f"doc_{p}")))
    docs = [f"doc_{p}" for p in PLATFORMS] if keep_docs else []
    return (
        parsed.withColumn("reason", reason)
        .withColumn("accepted", F.col("reason").isNull())
        .select(*SNAPSHOT_COLUMNS, "accepted", "reason", *docs)
    )


def snapshot_quarantine(objects: DataFrame) -> DataFrame:
    """Verdict for every snapshot generation of every platform: accepted, or rejected with a reason."""
    return parse_all_platforms(objects).select("object_id", "accepted", "reason")
