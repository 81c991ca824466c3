"""Monthly panel: revenue, purchases, conversion and ad cost per client and month.

Each source is first reduced to one row per client and month, with no
lookback (a single grouped aggregation, partial on the map side).  A
*scope* frame then says who is scored with which parameters: one row per
score request, or per client for a portfolio run, with columns

    scope_id, client_key, bound (first month kept), ga_fallback_aov

Joining the monthly facts to the scope applies each scope's own lookback, so
requests with different dates share the same aggregates.  The sources are:

* store sales (gold ``tn_sales_monthly``), bounded, summed across currencies;
* analytics: the daily table when the client has no malformed daily date,
  bounded; otherwise gold ``ga_monthly``, unbounded;
* ad spend (gold ``ads_monthly`` of the ads platform), unbounded, months as
  stored (a NULL month is its own group).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_AS_OF
from ledgerlens.functions.math import ratio_or_null
from ledgerlens.session import materialize

PANEL_COLUMNS = ("purchase_revenue", "purchases", "user_conv_rate", "cost_meta", "cost_google")


def lookback_bound(as_of: Column, months_back: Column) -> Column:
    """First day of the month of ``as_of`` minus ``months_back`` months."""
    return F.trunc(F.add_months(as_of, (-months_back).cast("int")), "month")


def default_bound(as_of: dt.date = DEFAULT_AS_OF, months_back: int = 24) -> Column:
    return lookback_bound(F.lit(as_of), F.lit(months_back))


def _daily_date(c: Column) -> Column:
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))


def daily_invalid_clients(ga_daily: DataFrame) -> DataFrame:
    """Clients with a non-NULL daily date that is not a valid yyyyMMdd (they fall back to gold)."""
    return (
        ga_daily.where(F.col("date").isNotNull() & _daily_date(F.col("date")).isNull())
        .select("client_key").distinct()
    )


def ga_source(ga_daily: DataFrame, gold_clients: DataFrame) -> DataFrame:
    """Per client of the daily table or gold: 'monthly' after a daily failure, else 'daily'."""
    clients = ga_daily.select("client_key").unionByName(gold_clients.select("client_key")).distinct()
    bad = daily_invalid_clients(ga_daily).withColumn("bad", F.lit(True))
    return clients.join(bad, "client_key", "left").select(
        "client_key", F.when(F.col("bad"), F.lit("monthly")).otherwise(F.lit("daily")).alias("ga_source")
    )


def ga_daily_months(ga_daily: DataFrame) -> DataFrame:
    """Monthly analytics from the daily table, for clients whose dates are all valid.

    Repeated rows all count; sums ignore NULLs; ``ucr`` and ``ga_aov`` are
    NULL on a zero or NULL denominator.
    """
    # Rows are summed before clients are left out, so a client with very many rows never meets in one task.
    m = ga_daily.where(F.col("date").isNotNull()).groupBy(
        "client_key", F.trunc(_daily_date(F.col("date")), "month").alias("month")).agg(
        F.sum("sessions").alias("sessions"),
        F.sum("transactions").alias("transactions"),
        F.sum("purchaseRevenue").alias("ga_revenue"),
    )
    invalid = m.where(F.col("month").isNull()).select("client_key")
    m = m.join(invalid, "client_key", "left_anti")
    return m.withColumn("ucr", ratio_or_null("transactions", "sessions")).withColumn(
        "ga_aov", ratio_or_null("ga_revenue", "transactions")
    )


def ga_gold_months(gold_ga: DataFrame) -> DataFrame:
    """Monthly analytics from gold ``ga_monthly``, summed over platforms."""
    m = gold_ga.groupBy("client_key", "month").agg(
        F.sum("sessions").alias("sessions"),
        F.sum("transactions").alias("transactions"),
        F.sum("purchaseRevenue").alias("ga_revenue"),
    )
    return m.withColumn("ucr", ratio_or_null("transactions", "sessions"))


def sales_months(gold_tn: DataFrame) -> DataFrame:
    """Store revenue and orders per client and month, all platforms and currencies together."""
    return gold_tn.groupBy("client_key", "month").agg(
        F.sum("gross_revenue").alias("purchase_revenue"), F.sum("orders").alias("purchases")
    )


def ad_spend_months(gold_ads: DataFrame) -> DataFrame:
    """Ad spend per client and month for the ads platform; months as stored."""
    return gold_ads.where(F.col("platform") == "meta-ads").groupBy("client_key", "month").agg(
        F.sum("spend").alias("cost_meta")
    )


@dataclass
class MonthlyFacts:
    """The per-client monthly inputs of the panel, built once and shared by every scope."""

    sales: DataFrame
    ads: DataFrame
    ga_daily: DataFrame
    ga_gold: DataFrame

    @classmethod
    def of(cls, gold, daily_months: DataFrame, fallback: DataFrame) -> MonthlyFacts:
        """From the gold tables by name, ``ga_daily_months`` and the clients whose analytics come from gold."""
        return cls(sales_months(gold["tn_sales_monthly"]), ad_spend_months(gold["ads_monthly"]), daily_months,
                   ga_gold_months(gold["ga_monthly"]).join(fallback, "client_key", "left_semi"))

    def written(self, folder: str) -> MonthlyFacts:
        """The same facts, read from one table tagged by source."""
        union = None
        for field in fields(self):
            part = getattr(self, field.name).withColumn("_source", F.lit(field.name))
            union = part if union is None else union.unionByName(part, allowMissingColumns=True)
        stored = materialize(union, folder, "facts")
        return MonthlyFacts(*[stored.where(F.col("_source") == f.name).select(*getattr(self, f.name).columns) for f in fields(self)])

    def analytics(self) -> DataFrame:
        """The analytics source chosen per client, with a flag telling whether the lookback applies."""
        daily = self.ga_daily.select("client_key", "month", "sessions", "transactions", "ga_revenue", "ucr",
                                     F.lit(True).alias("bounded"))
        gold = self.ga_gold.select("client_key", "month", "sessions", "transactions", "ga_revenue", "ucr",
                                   F.lit(False).alias("bounded"))
        return daily.unionByName(gold)

    def clients(self) -> DataFrame:
        """Every client with a row in any panel source."""
        return (
            self.sales.select("client_key").unionByName(self.analytics().select("client_key"))
            .unionByName(self.ads.select("client_key")).distinct()
        )


def default_scope(facts: MonthlyFacts, as_of: dt.date = DEFAULT_AS_OF, months_back: int = 24,
                  ga_fallback_aov: float = 0.0) -> DataFrame:
    """One scope per client with a panel source, all with the same parameters; scope_id is the client."""
    return facts.clients().select(
        F.col("client_key").alias("scope_id"), "client_key",
        default_bound(as_of, months_back).alias("bound"),
        F.lit(float(ga_fallback_aov)).alias("ga_fallback_aov"),
    )


def scoped_sales(facts: MonthlyFacts, scope: DataFrame) -> DataFrame:
    return scope.select("scope_id", "client_key", "bound").join(facts.sales, "client_key").where(
        F.col("month") >= F.col("bound")
    ).drop("bound")


def scoped_analytics(facts: MonthlyFacts, scope: DataFrame) -> DataFrame:
    return scope.select("scope_id", "client_key", "bound", "ga_fallback_aov").join(facts.analytics(), "client_key").where(
        ~F.col("bounded") | (F.col("month") >= F.col("bound"))
    ).drop("bound", "bounded")


def scoped_ad_spend(facts: MonthlyFacts, scope: DataFrame) -> DataFrame:
    return scope.select("scope_id", "client_key").join(facts.ads, "client_key")


def month_spine(facts: MonthlyFacts, scope: DataFrame) -> DataFrame:
    """Distinct (scope, month) present in sales, analytics or ad spend; gaps are not filled."""
    cols = ["scope_id", "client_key", "month"]
    return (
        scoped_sales(facts, scope).select(*cols)
        .unionByName(scoped_analytics(facts, scope).select(*cols))
        .unionByName(scoped_ad_spend(facts, scope).select(*cols))
        .distinct()
    )


def monthly_panel(facts: MonthlyFacts, scope: DataFrame) -> DataFrame:
    """The panel: one row per spine month with revenue, purchases, conversion and ad cost.

    Revenue is the first non-NULL of store revenue (even 0), non-zero
    analytics revenue, analytics purchases times the fallback order value
    (both non-zero), else 0.  A NULL spine month matches nothing.
    """
    keys = ["scope_id", "client_key", "month"]
    ordered = F.when((F.col("transactions") != 0) & (F.col("ga_fallback_aov") != 0), F.col("transactions") * F.col("ga_fallback_aov"))
    parts = [
        scoped_sales(facts, scope).select(*keys, "purchase_revenue", "purchases"),
        scoped_analytics(facts, scope).select(*keys, F.nullif("ga_revenue", F.lit(0.0)).alias("ga_revenue"), ordered.alias("ordered"), "transactions", "ucr"),
        scoped_ad_spend(facts, scope).select(*keys, "cost_meta"),
    ]
    rows = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    # Each source has one row at most for a scope and month.
    values = ("purchase_revenue", "purchases", "ga_revenue", "ordered", "transactions", "ucr", "cost_meta")
    p = rows.groupBy(*keys).agg(*[F.max(F.when(F.col("month").isNotNull(), F.col(v))).alias(v) for v in values])
    return p.select(
        *keys,
        F.coalesce("purchase_revenue", "ga_revenue", "ordered", F.lit(0.0)).cast("double").alias("purchase_revenue"),
        F.coalesce("purchases", "transactions", F.lit(0)).cast("bigint").alias("purchases"),
        F.coalesce("ucr", F.lit(0.0)).alias("user_conv_rate"),
        F.coalesce("cost_meta", F.lit(0.0)).alias("cost_meta"),
        F.lit(0.0).alias("cost_google"),
    )


# Result SQL (DuckDB) of the daily analytics panel with the default bound 2024-01-01.
PANEL_GA_DAILY_SQL = """
WITH bad AS (
  SELECT DISTINCT client_key FROM ga_daily
  WHERE date IS NOT NULL AND (NOT regexp_full_match(date, '[0-9]{8}') OR try_strptime(date, '%Y%m%d') IS NULL)
), days AS (
  SELECT client_key, CAST(date_trunc('month', strptime(date, '%Y%m%d')) AS DATE) AS month,
         sessions, transactions, purchaseRevenue
  FROM ga_daily WHERE date IS NOT NULL AND client_key NOT IN (SELECT client_key FROM bad)
), sums AS (
  SELECT client_key, month, CAST(sum(sessions) AS BIGINT) AS sessions, CAST(sum(transactions) AS BIGINT) AS transactions,
         sum(purchaseRevenue) AS ga_revenue
  FROM days WHERE month >= DATE '2024-01-01' GROUP BY client_key, month
)
SELECT client_key, month, sessions, transactions, ga_revenue,
       CASE WHEN sessions <> 0 THEN transactions / sessions END AS ucr,
       CASE WHEN transactions <> 0 THEN ga_revenue / transactions END AS ga_aov
FROM sums
"""
