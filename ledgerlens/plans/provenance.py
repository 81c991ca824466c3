"""Which stored snapshots a score rests on, so that a credit decision can be explained and repeated."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import panel, scoring
from ledgerlens.plans.context import Inputs, score_request_scope
from ledgerlens.plans.score import score_parts
from ledgerlens.sources.snapshots import resolve_live, snapshot_paths


def panel_sources(inp: Inputs, used: DataFrame) -> DataFrame:
    """The snapshots whose gold rows enter the panel months in ``used`` (scope_id, client_key, month, bound)."""
    month = F.col("used_month").eqNullSafe(F.col("month"))
    used = used.withColumnRenamed("month", "used_month")

    def behind(rows: DataFrame, where=month) -> DataFrame:
        return used.join(rows.select("client_key", "month", "object_id"), "client_key").where(where).select("scope_id", "object_id")

    fallback = panel.daily_invalid_clients(inp.ga_daily)
    return (
        behind(inp.gold["tn_sales_monthly"], month & (F.col("month") >= F.col("bound")))
        .unionAll(behind(inp.gold["ads_monthly"].where(F.col("platform") == "meta-ads")))
        .unionAll(behind(inp.gold["ga_monthly"].join(fallback, "client_key", "left_semi")))
    )


def score_sources(spark: SparkSession, folder: str) -> DataFrame:
    """One row per scored request and snapshot behind its score.

    These are the snapshots of the gold rows in the panel months averaged, of the latest Instagram row unless the
    request brings its own values, of the latest TikTok row, and the live catalog and registry snapshots, even rejected
    ones. Scoring from these snapshots and the daily analytics alone gives the same score.
    """
    inp = Inputs(spark, folder)
    scope = score_request_scope(inp.requests, inp.cfg)
    parts = score_parts(inp, scope)
    scored = scope.join(parts["base"].select("scope_id"), "scope_id", "left_semi").select("scope_id", "client_key", "bound", "aggregate_last_n")
    months = parts["panel"].select("scope_id", "month").join(scored, "scope_id")
    used = scoring.last_rows(months, F.col("aggregate_last_n")).select("scope_id", "client_key", "month", "bound")
    from_gold = parts["social"].where(F.col("source") == "gold").select("scope_id")
    live = resolve_live(snapshot_paths(inp.objects, ("merchant", "bcra")))
    sources = [
        panel_sources(inp, used),
        scored.join(from_gold, "scope_id", "left_semi").join(inp.latest_ig, "client_key").select("scope_id", "object_id"),
        scored.join(inp.latest_tt, "client_key").select("scope_id", "object_id"),
        scored.join(live, "client_key").select("scope_id", "object_id"),
    ]
    found = reduce(DataFrame.unionAll, sources).distinct()
    return found.join(inp.gold.snapshots.select("object_id", "client_key", "platform"), "object_id").select(
        F.col("scope_id").alias("request_id"), "object_id", "client_key", "platform")
