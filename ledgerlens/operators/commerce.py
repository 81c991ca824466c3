"""Store, analytics and advertising transforms: parsed snapshots to monthly rows.

Inputs are accepted snapshot frames from ``quarantine.accepted_platform``
(one row per snapshot with its parsed ``doc``).  Arrays are unnested with
``explode``; the per-snapshot reductions that stay inside one document (ad
days to a month) use higher-order array functions, so they need no shuffle.
Monthly rollups group by snapshot and month and aggregate map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.math import ratio_nonzero_or_zero, ratio_signed_infinity
from ledgerlens.functions.normalize import (
    is_decimal,
    is_empty,
    lenient_double,
    lenient_long,
    written_date,
)
from ledgerlens.operators.quarantine import store_order_list
from ledgerlens.schemas import ADS_DOUBLE_MEASURES, ADS_LONG_MEASURES

SNAP = ("object_id", "client_key", "platform", "generation")


def store_orders(accepted_tn: DataFrame, only_paid: bool = False) -> DataFrame:
    """Orders of every accepted store snapshot with written date, currency, amounts and paid flag.

    Orders come from ``ventas`` when it is non-empty, else from every array of
    ``ventas_diarias``.  Orders without a readable ``created_at`` are
    dropped.  Nothing is de-duplicated: an order re-sent in a later snapshot
    appears again.
    """
    o = F.col("o")
    orders = accepted_tn.select(*SNAP, F.posexplode(store_order_list(F.col("doc"))).alias("position", "o"))
    out = orders.select(
        *SNAP, "position", o["id"].alias("order_id"),
        written_date(o["created_at"]).alias("order_date"),
        F.when(is_empty(o["currency"]), F.lit("NA")).otherwise(o["currency"]).alias("currency"),
        lenient_double(o["total"]).alias("total"),
        lenient_double(o["subtotal"]).alias("subtotal"),
        (lenient_double(o["discount"]) + lenient_double(o["discount_gateway"])).alias("discount"),
        F.coalesce(F.lower(o["payment_status"]) == "paid", F.lit(False)).alias("paid"),
    ).where(F.col("order_date").isNotNull())
    out = out.withColumn("month", F.trunc("order_date", "month"))
    if only_paid:
        out = out.where("paid")
    return out


def store_sales_monthly(orders: DataFrame) -> DataFrame:
    """Monthly sales per snapshot and currency; revenue is never converted between currencies."""
    return (
        orders.groupBy(*SNAP, "month", "currency")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("total").alias("gross_revenue"),
            F.sum("subtotal").alias("subtotal"),
            F.sum("discount").alias("discount"),
            F.count_if("paid").alias("paid"),
        )
        .withColumn("avg_order_value", F.col("gross_revenue") / F.col("orders"))
    )


def distinct_orders(orders: DataFrame) -> DataFrame:
    """Every order of a client once, as ``store_orders`` gives it for the newest snapshot that lists it.

    Within one snapshot the last entry counts. Orders without an id can't be told apart and are left out.
    """
    last = F.max_by(F.struct("month", "currency", "total"), F.struct("generation", "position"))
    known = orders.where(~is_empty("order_id")).groupBy("client_key", "order_id").agg(last.alias("o"))
    return known.select("client_key", "order_id", "o.*")


def restated_sales(orders: DataFrame, gold_sales: DataFrame) -> DataFrame:
    """Monthly sales from distinct orders beside those that gold holds.

    Snapshots overlap, and gold keeps what the newest one says about a month. A snapshot that brings a few late orders
    of an old month so replaces the whole month; ``missing_orders`` shows by how much.
    """
    keys = ["client_key", "month", "currency"]
    true = distinct_orders(orders).groupBy(*keys).agg(F.count(F.lit(1)).alias("orders"), F.sum("total").alias("gross_revenue"))
    held = gold_sales.groupBy(*keys).agg(F.sum("orders").alias("gold_orders"), F.sum("gross_revenue").alias("gold_revenue"))
    both = true.join(held, keys, "full").fillna({"orders": 0, "gross_revenue": 0.0, "gold_orders": 0, "gold_revenue": 0.0})
    return both.withColumn("missing_orders", F.col("orders") - F.col("gold_orders"))


def ga_monthly(accepted_ga: DataFrame) -> DataFrame:
    """Monthly sums of each analytics snapshot's daily series, with ratios recomputed from the sums.

    Measures are read leniently (junk, empty and NULL count 0); the entries'
    own ratio fields are ignored.
    """
    e = F.col("e")
    days = accepted_ga.select(*SNAP, F.explode("doc.series.daily").alias("e")).select(
        *SNAP,
        F.trunc(F.try_to_date(F.substring(e["date"], 1, 8), "yyyyMMdd"), "month").alias("month"),
        lenient_double(e["sessions"]).alias("sessions"),
        lenient_double(e["transactions"]).alias("transactions"),
        lenient_double(e["purchaseRevenue"]).alias("purchaseRevenue"),
    )
    sums = days.groupBy(*SNAP, "month").agg(
        F.sum("sessions").alias("s"), F.sum("transactions").alias("t"), F.sum("purchaseRevenue").alias("r")
    )
    return sums.select(
        *SNAP, "month",
        F.col("s").cast("bigint").alias("sessions"),
        F.col("t").cast("bigint").alias("transactions"),
        F.col("r").alias("purchaseRevenue"),
        ratio_nonzero_or_zero("r", "t").alias("averagePurchaseRevenue"),
        ratio_nonzero_or_zero("t", "s").alias("purchaseConversionRate"),
    )


def ads_monthly(accepted_ads: DataFrame) -> DataFrame:
    """One row per month entry of every campaign of every accepted ads snapshot.

    Day metrics are summed inside the document with ``aggregate``; an entry
    without days gives zeros.  ``month`` is the entry's written date, not
    floored to the first of the month.
    """
    camp = accepted_ads.select(*SNAP, F.posexplode("doc.metrics").alias("campaign_pos", "c"))
    months = camp.select(
        *SNAP, "campaign_pos",
        F.col("c.campaign_id").alias("campaign_id"),
        F.col("c.campaign_name").alias("campaign_name"),
        F.posexplode("c.months").alias("month_pos", "m"),
    )
    def day_sum(name, reader, zero):
        return F.aggregate(F.col("m.days"), zero, lambda acc, d: acc + reader(d[name])).alias(name)

    sums = [day_sum(n, lenient_double, F.lit(0.0)) for n in ADS_DOUBLE_MEASURES]
    sums += [day_sum(n, lenient_long, F.lit(0).cast("bigint")) for n in ADS_LONG_MEASURES]
    out = months.select(
        *SNAP, "campaign_pos", "month_pos", written_date(F.col("m.month")).alias("month"),
        "campaign_id", "campaign_name", *sums,
    )
    zero_fill = {n: 0.0 for n in ADS_DOUBLE_MEASURES} | {n: 0 for n in ADS_LONG_MEASURES}
    return out.fillna(zero_fill)


def ads_efficiency(ads: DataFrame) -> DataFrame:
    """Click-through rate and return on ad spend; 0/0 is 0 and x/0 is a signed infinity."""
    return ads.withColumn("ctr", ratio_signed_infinity("clicks", "impressions")).withColumn(
        "roas", ratio_signed_infinity("website_purchase_conversion_value", "spend")
    )


def measure_values(ga_objects: DataFrame) -> DataFrame:
    """Every distinct analytics measure value (NULL once): lenient number and strict verdict."""
    e = F.col("e")
    present = F.array(*[
        F.when(F.map_contains_key(e, k), F.struct(e[k].alias("value")))
        for k in ("sessions", "transactions", "purchaseRevenue")
    ])
    vals = ga_objects.select(F.explode("doc.series.daily").alias("e")).select(
        F.explode(F.filter(present, lambda x: x.isNotNull())).alias("x")
    ).select("x.value")
    return vals.distinct().select(
        "value",
        lenient_double("value").alias("lenient"),
        (is_empty("value") | is_decimal("value")).alias("strict_ok"),
    )


def created_at_texts(tn_objects: DataFrame) -> DataFrame:
    """Every distinct order ``created_at`` text of store snapshots, from both order lists."""
    daily = F.flatten(F.filter(F.map_values("doc.ventas_diarias"), lambda a: a.isNotNull()))
    both = F.concat(F.coalesce("doc.ventas", F.array()), F.coalesce(daily, F.array()))
    return (
        tn_objects.select(F.explode(F.transform(both, lambda o: o["created_at"])).alias("created_at"))
        .where(F.col("created_at").isNotNull())
        .distinct()
    )
