"""End-to-end scoring of a scope: panel, sub-scores, social blend, base, overlays, final score.

One lazy plan for every scope at once: the panel shuffles on (client,
month), the last-N window on the scope, and per-client features join on the
client key.  The number of Spark jobs does not grow with the number of
clients.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.math import score_1000
from ledgerlens.operators import bureau, catalog, panel, scoring
from ledgerlens.plans.context import Inputs
from ledgerlens.sources.snapshots import resolve_live, snapshot_paths

SCORE_COLUMNS = ("base01", "ig", "ig01", "tt01", "social01", "merchant01", "bcra01", "final01")


def live_overlays(inp: Inputs) -> DataFrame:
    """Per client: catalog overlay and bureau score of its live snapshots (absent when missing or rejected)."""
    live = resolve_live(snapshot_paths(inp.objects, ("merchant", "bcra"))).select("object_id")
    merchant = inp.gold.accepted("merchant").join(live, "object_id", "left_semi")
    mc = catalog.catalog_overlay(merchant).select(
        "client_key", "merchant01", F.col("flags").alias("mc_flags")
    )
    bcra = inp.gold.accepted("bcra").join(live, "object_id", "left_semi")
    bs = bureau.bureau_score(bureau.bureau_features(bcra)).select(
        "client_key", "bcra01", F.col("flags").alias("bcra_flags")
    )
    return mc.join(bs, "client_key", "full")


def score_parts(inp: Inputs, scope: DataFrame) -> dict[str, DataFrame]:
    """The intermediate frames of a scoring run, keyed by name."""
    pnl = panel.monthly_panel(inp.facts, scope)
    scored = scoring.subscores(pnl, inp.cfg)
    social = scoring.social_parts(scope, inp.latest_ig, inp.tt_guarded)
    base = scoring.base_score(scored, social, scope, inp.cfg)
    return {"panel": pnl, "scored": scored, "social": social, "base": base}


def score_scope(inp: Inputs, scope: DataFrame, overlays: bool = False) -> DataFrame:
    """Score every scope row.

    Columns: scope_id, client_key, the score parts (``SCORE_COLUMNS``),
    flags, score (1..1000) and error.  ``error`` is 'empty_panel' when the
    scope has no panel row, or the Instagram error ('engagement',
    'followers'); all score columns are then NULL.
    """
    parts = score_parts(inp, scope)
    has_panel = parts["panel"].select("scope_id").distinct().withColumn("has_panel", F.lit(True))
    j = (
        scope.select("scope_id", "client_key")
        .join(parts["social"].select("scope_id", "ig", "ig01", "tt01", "social01", "ig_error"), "scope_id", "left")
        .join(parts["base"].select("scope_id", "base01"), "scope_id", "left")
        .join(has_panel, "scope_id", "left")
    )
    error = F.when(F.col("has_panel").isNull(), F.lit("empty_panel")).otherwise(F.col("ig_error"))
    j = j.withColumn("error", error)
    if overlays:
        ov = live_overlays(inp)
        j = j.join(ov, "client_key", "left")
        blended = scoring.overlay_blend_columns(F.col("base01"), F.col("merchant01"), F.col("bcra01"), inp.cfg)
        flags = F.concat(F.coalesce("mc_flags", F.array().cast("array<string>")),
                         F.coalesce("bcra_flags", F.array().cast("array<string>")))
        j = j.withColumn("blended01", blended).withColumn("flags", flags)
        capped, cap = scoring.risk_cap_columns(F.col("blended01"), F.col("bcra_flags"), inp.cfg)
        j = j.withColumn("final01", capped).withColumn("cap", cap)
    else:
        j = (j.withColumn("merchant01", F.lit(None).cast("double")).withColumn("bcra01", F.lit(None).cast("double"))
             .withColumn("blended01", F.col("base01")).withColumn("final01", F.col("base01"))
             .withColumn("cap", F.lit(None).cast("double"))
             .withColumn("flags", F.array().cast("array<string>")))
    ok = F.col("error").isNull()
    for c in (*SCORE_COLUMNS, "blended01", "cap"):
        j = j.withColumn(c, F.when(ok, F.col(c)))
    return j.withColumn("score", score_1000(F.col("final01"))).select(
        "scope_id", "client_key", *SCORE_COLUMNS, "blended01", "cap", "flags", "score", "error"
    )


def score_from_store_sales(orders: DataFrame, as_of, months_back: int = 24, aggregate_last_n: int = 12,
                           cfg=None) -> DataFrame:
    """Smallest end-to-end score: store sales only, no analytics, ads or social.

    ``orders`` has client_key, month (first day) and revenue.  Per client
    and month the panel has revenue and order count, zero conversion and
    cost; the base score averages the last ``aggregate_last_n`` months with
    rows.  Returns client_key, months (rows used) and score.
    """
    from ledgerlens.config import ScoringConfig
    from ledgerlens.operators.panel import default_bound

    cfg = cfg or ScoringConfig()
    monthly = (
        orders.where(F.col("month") >= default_bound(as_of, months_back))
        .groupBy("client_key", "month")
        .agg(F.sum("revenue").alias("purchase_revenue"), F.count(F.lit(1)).alias("purchases"))
        .select(F.col("client_key").alias("scope_id"), "client_key", "month", "purchase_revenue", "purchases",
                F.lit(0.0).alias("user_conv_rate"), F.lit(0.0).alias("cost_meta"), F.lit(0.0).alias("cost_google"))
    )
    scored = scoring.subscores(monthly, cfg)
    social = scored.select("scope_id").distinct().select(
        "scope_id", F.lit(0.0).alias("social01"), F.lit(None).cast("string").alias("ig_error")
    )
    scope = scored.select("scope_id").distinct().withColumn("aggregate_last_n", F.lit(aggregate_last_n))
    base = scoring.base_score(scored, social, scope, cfg)
    return base.select(F.col("scope_id").alias("client_key"), F.col("rows_used").alias("months"),
                       score_1000(F.col("base01")).alias("score"))
