"""The scoring model: monthly sub-scores, social parts, base score, overlays and final score.

Everything is keyed by ``scope_id`` (a score request, or a client in a
portfolio run) and expressed as column arithmetic; per-client inputs
(latest social rows, overlays) are joined on the client key.  Windows are
always partitioned by scope, and "latest row" lookups are ``max_by``
aggregations, so one client with many rows does not become one huge task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import ScoringConfig
from ledgerlens.functions.math import clip01, falling_ramp, ramp, ratio_or_zero

# TikTok normalisers: the rate at which each part reaches a full score.
TT_ER_FULL = 0.15
TT_COMMENT_FULL = 0.03
TT_SHARE_FULL = 0.02
TT_VPF_FULL = 50.0
# TikTok weights: quality (share 0.6, comment 0.4), reach (views per follower 0.65, share 0.35),
# and the final mix of quality, engagement, reach, growth (always 0) and consistency.
TT_QUALITY = (0.6, 0.4)
TT_REACH = (0.65, 0.35)
TT_MIX = (0.40, 0.25, 0.20, 0.10, 0.05)


def unit_economics(panel: DataFrame) -> DataFrame:
    """Total ad cost, acquisition cost and return on ad spend per panel month (0 on a zero denominator)."""
    cost = F.col("cost_google") + F.col("cost_meta")
    return panel.withColumn("cost", cost).withColumn("cac", ratio_or_zero("cost", "purchases")).withColumn(
        "roas", ratio_or_zero("purchase_revenue", "cost")
    )


def subscores(panel: DataFrame, cfg: ScoringConfig = ScoringConfig()) -> DataFrame:
    """Conversion, ROAS, revenue and CAC sub-scores of every panel month."""
    ue = unit_economics(panel)
    return (
        ue.withColumn("conversion_score", ramp("user_conv_rate", cfg.conversion_floor, cfg.conversion_benchmark))
        .withColumn("roas_score", ramp("roas", cfg.roas_floor, cfg.roas_benchmark))
        .withColumn("sales_score", ramp("purchase_revenue", cfg.revenue_floor, cfg.revenue_benchmark))
        .withColumn("cac_score", falling_ramp("cac", cfg.cac_ideal, cfg.cac_max))
    )


def latest_instagram(gold_social: DataFrame) -> DataFrame:
    """Each client's newest gold Instagram row and its snapshot (ties: greatest generation); NULLs become 0."""
    best = F.max_by(
        F.struct("fetched_at", "followers", "engagement_rate", "object_id"),
        F.struct("fetched_at", "source_generation"),
    )
    return (
        gold_social.where(F.col("platform") == "ig").groupBy("client_key").agg(best.alias("r"))
        .select(
            "client_key", "r.fetched_at",
            F.coalesce("r.followers", F.lit(0)).cast("bigint").alias("followers"),
            F.coalesce("r.engagement_rate", F.lit(0.0)).alias("engagement_rate"), "r.object_id",
        )
    )


def latest_tiktok(gold_rollup: DataFrame) -> DataFrame:
    """Each client's newest gold TikTok rollup and its snapshot (ties: as_of_date, then generation)."""
    cols = ["fetched_at", "er_30d", "comment_rate_30d", "share_rate_30d", "views_per_follower",
            "consistency_score", "is_observable_30d", "object_id"]
    best = F.max_by(F.struct(*cols), F.struct("fetched_at", "as_of_date", "source_generation"))
    return gold_rollup.groupBy("client_key").agg(best.alias("r")).select("client_key", *[f"r.{c}" for c in cols])


def instagram_inputs(scope: DataFrame, latest_ig: DataFrame) -> DataFrame:
    """Instagram inputs per scope: the caller's pair when both are given, else the latest gold row.

    ``scope`` has scope_id, client_key, followers_override and
    engagement_override.
    """
    both = F.col("followers_override").isNotNull() & F.col("engagement_override").isNotNull()
    j = scope.select("scope_id", "client_key", "followers_override", "engagement_override").join(
        latest_ig.select("client_key", F.col("followers").alias("g_f"), F.col("engagement_rate").alias("g_e"),
                         F.lit(True).alias("has_gold")),
        "client_key", "left",
    )
    return j.select(
        "scope_id", "client_key",
        F.when(both, F.col("followers_override")).otherwise(F.col("g_f")).cast("bigint").alias("followers"),
        F.when(both, F.col("engagement_override")).otherwise(F.col("g_e")).cast("double").alias("engagement"),
        F.when(both, F.lit("override")).when(F.col("has_gold"), F.lit("gold")).otherwise(F.lit("absent"))
        .alias("source"),
    )


def instagram_score_columns(followers: Column, engagement: Column, rrss_policy: Column):
    """(ig01, present, error) from followers, engagement and the missing-Instagram policy."""
    present = followers.isNotNull() & engagement.isNotNull()
    error = F.when(present & (engagement > 1), F.lit("engagement")).when(present & (followers < 0),
                                                                        F.lit("followers"))
    score = clip01(F.log(followers.cast("double") + F.lit(1.0)) * clip01(engagement))
    absent = F.when(F.coalesce(rrss_policy, F.lit("renormalize")) == "neutral", F.lit(0.5)).otherwise(F.lit(0.0))
    ig01 = F.when(~present, absent).when(error.isNull(), score)
    return ig01, present, error


def tiktok_score(latest_tt: DataFrame) -> DataFrame:
    """TikTok score parts of each client's latest rollup; NULL features count 0."""
    def z(c):
        return F.coalesce(F.col(c), F.lit(0.0))

    er = clip01(z("er_30d") / TT_ER_FULL)
    cr = clip01(z("comment_rate_30d") / TT_COMMENT_FULL)
    sr = clip01(z("share_rate_30d") / TT_SHARE_FULL)
    vpf = clip01(F.log1p(z("views_per_follower")) / F.log1p(F.lit(TT_VPF_FULL)))
    cons = clip01(z("consistency_score"))
    quality = TT_QUALITY[0] * sr + TT_QUALITY[1] * cr
    reach = TT_REACH[0] * vpf + TT_REACH[1] * sr
    wq, we, wr, wg, wc = TT_MIX
    raw = clip01(wq * quality + we * er + wr * reach + wg * F.lit(0.0) + wc * cons)
    return latest_tt.select("client_key", raw.alias("tt_raw"), vpf.alias("vpf01"), quality.alias("quality"),
                            er.alias("er01"), "is_observable_30d")


def tiktok_guardrails(tt_scores: DataFrame, cfg: ScoringConfig = ScoringConfig()) -> DataFrame:
    """Cap suspicious scores (high reach, low quality and engagement); keep only observable accounts."""
    capped = (F.col("vpf01") > 0.8) & (F.col("quality") < 0.2) & (F.col("er01") < 0.2)
    score = F.when(capped, F.least(F.col("tt_raw"), F.lit(cfg.tiktok_cap))).otherwise(F.col("tt_raw"))
    return tt_scores.select(
        "client_key", capped.alias("capped"),
        F.when(F.coalesce(F.col("is_observable_30d"), F.lit(False)), score).alias("tt01"),
    )


def blend_columns(ig: Column, tt: Column, blend_policy: Column, rrss_policy: Column) -> Column:
    """Social component from the Instagram and TikTok parts under the two policies."""
    policy = F.coalesce(blend_policy, F.lit("split"))
    mean = F.coalesce((ig + tt) / F.lit(2.0), ig, tt)
    blend = (
        F.when(policy == "best", F.greatest(ig, tt))
        .when(policy == "ig_only", ig)
        .when(policy == "tt_only", tt)
        .otherwise(mean)
    )
    neutral = F.coalesce(rrss_policy, F.lit("renormalize")) == "neutral"
    return F.coalesce(blend, F.when(neutral, F.lit(0.5)).otherwise(F.lit(0.0)))


def social_parts(scope: DataFrame, latest_ig: DataFrame, tt_guarded: DataFrame) -> DataFrame:
    """Per scope: Instagram inputs and score, TikTok score, and the blended social component.

    ``scope`` has scope_id, client_key, followers_override,
    engagement_override, rrss_policy and blend_policy.
    """
    ig_in = instagram_inputs(scope, latest_ig)
    j = (
        ig_in.join(scope.select("scope_id", "rrss_policy", "blend_policy"), "scope_id")
        .join(tt_guarded.select("client_key", "tt01"), "client_key", "left")
    )
    ig01, present, error = instagram_score_columns(F.col("followers"), F.col("engagement"), F.col("rrss_policy"))
    renorm = F.coalesce(F.col("rrss_policy"), F.lit("renormalize")) == "renormalize"
    j = j.select("scope_id", "client_key", "followers", "engagement", "source", "rrss_policy", "blend_policy",
                 "tt01", ig01.alias("ig01"), present.alias("present"), error.alias("ig_error"))
    ig = F.when(~F.col("present") & renorm, F.lit(None).cast("double")).otherwise(F.col("ig01"))
    return j.withColumn("ig", ig).withColumn("tt", F.col("tt01")).withColumn(
        "social01", blend_columns(F.col("ig"), F.col("tt"), F.col("blend_policy"), F.col("rrss_policy"))
    )


def _monthly_mix(cfg: ScoringConfig, social: Column) -> Column:
    return (cfg.w_sales * F.col("sales_score") + cfg.w_roas * F.col("roas_score")
            + cfg.w_conversion * F.col("conversion_score") + cfg.w_cac * F.col("cac_score")
            + cfg.w_social * social)


def monthly_scores(scored_panel: DataFrame, social: DataFrame, cfg: ScoringConfig = ScoringConfig()) -> DataFrame:
    """Monthly score per scope and month, renormalising without Instagram under 'renormalize'.

    Scopes with an Instagram error are left out.
    """
    s = social.where(F.col("ig_error").isNull()).select("scope_id", "ig01", "present", "rrss_policy")
    j = scored_panel.join(s, "scope_id")
    renorm = ~F.col("present") & (F.coalesce(F.col("rrss_policy"), F.lit("renormalize")) == "renormalize")
    no_social = (cfg.w_sales * F.col("sales_score") + cfg.w_roas * F.col("roas_score")
                 + cfg.w_conversion * F.col("conversion_score") + cfg.w_cac * F.col("cac_score"))
    score01 = F.when(renorm, no_social / F.lit(1.0 - cfg.w_social)).otherwise(_monthly_mix(cfg, F.col("ig01")))
    return j.select("scope_id", "client_key", "month", score01.alias("score01"),
                    (score01 * F.lit(100.0)).alias("score100"))


def last_rows(df: DataFrame, n: Column) -> DataFrame:
    """Rows of each scope among its last ``n`` by month, a NULL month counting as the latest."""
    w = Window.partitionBy("scope_id").orderBy(F.col("month").desc_nulls_first())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def score_summary(monthly: DataFrame, scope: DataFrame, method: str = "mean_last_n") -> DataFrame:
    """Per scope, the mean of the last N monthly scores (or the latest one) on the 0..100 scale; 0 if none."""
    params = scope.select("scope_id", "aggregate_last_n")
    if method == "latest":
        agg = monthly.groupBy("scope_id").agg(
            F.max_by("score100", F.struct(F.col("month").isNull().alias("n"), F.col("month").alias("m")))
            .alias("summary100"))
    else:
        last = last_rows(monthly.join(params, "scope_id"), F.col("aggregate_last_n"))
        agg = last.groupBy("scope_id").agg(F.avg("score100").alias("summary100"))
    return agg


def base_score(scored_panel: DataFrame, social: DataFrame, scope: DataFrame,
               cfg: ScoringConfig = ScoringConfig()) -> DataFrame:
    """Fixed-weight monthly scores with the blended social part, averaged over the last N rows and clipped.

    Scopes with an Instagram error, or without panel rows, get no row.
    """
    s = social.where(F.col("ig_error").isNull()).select("scope_id", "social01")
    j = scored_panel.join(s, "scope_id").withColumn("m", _monthly_mix(cfg, F.col("social01")))
    last = last_rows(j.join(scope.select("scope_id", "aggregate_last_n"), "scope_id"), F.col("aggregate_last_n"))
    return last.groupBy("scope_id").agg(
        clip01(F.avg("m")).alias("base01"), F.count(F.lit(1)).alias("rows_used")
    )


def overlay_blend_columns(base: Column, merchant: Column, bureau: Column, cfg: ScoringConfig = ScoringConfig()):
    """Weighted mean of the base score and the overlays that are present."""
    wb = max(0.0, 1.0 - cfg.w_merchant - cfg.w_bureau)
    wm = F.when(merchant.isNotNull(), F.lit(cfg.w_merchant)).otherwise(F.lit(0.0))
    wr = F.when(bureau.isNotNull(), F.lit(cfg.w_bureau)).otherwise(F.lit(0.0))
    total = F.lit(wb) + wm + wr
    num = F.lit(wb) * base + F.coalesce(merchant * wm, F.lit(0.0)) + F.coalesce(bureau * wr, F.lit(0.0))
    return F.when(total <= 0, base).otherwise(num / total)


def risk_cap_columns(score: Column, flags: Column, cfg: ScoringConfig = ScoringConfig()):
    """(capped score, cap) from the bureau flags."""
    crit = F.coalesce(F.array_contains(flags, "bcra_critical"), F.lit(False))
    high = F.coalesce(F.array_contains(flags, "bcra_high_risk"), F.lit(False))
    cap = F.when(crit, F.lit(cfg.cap_critical)).when(high, F.lit(cfg.cap_high_risk))
    return F.when(cap.isNotNull() & score.isNotNull(), F.least(score, cap)).otherwise(score), cap
