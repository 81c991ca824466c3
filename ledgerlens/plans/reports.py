"""Read-only reports over the raw tables of one folder.

Each function takes ``(spark, folder)``, reads the raw tables of ``folder``
and returns a lazy DataFrame.  Defaults are the production settings: as-of
date 2026-01-01, 24 months of lookback, 12 rows averaged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.normalize import period_month, utc_instant, written_date, written_date_readable
from ledgerlens.operators import bureau, catalog, commerce, panel, scoring, social
from ledgerlens.operators.quarantine import accepted_platform, parse_platform, snapshot_quarantine as quarantine
from ledgerlens.plans.context import Inputs, client_scope, score_request_scope
from ledgerlens.plans.gold import gold_counts
from ledgerlens.plans.score import score_parts, score_scope
from ledgerlens.schemas import gold_column_names
from ledgerlens.session import materialize, prepare_session
from ledgerlens.sources import snapshots as snaps
from ledgerlens.sources import tables

# --- landing bucket -------------------------------------------------------------------------


def snapshot_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored object with its path parts and whether its body is one JSON object."""
    return snaps.snapshot_scan(Inputs(spark, folder).objects)


def snapshot_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """The live snapshot per client and logical platform."""
    return snaps.resolve_live(snaps.snapshot_paths(Inputs(spark, folder).objects))


def platform_detect(spark: SparkSession, folder: str) -> DataFrame:
    """Per client, the sorted logical platforms having a snapshot."""
    return snaps.detect_platforms(snaps.snapshot_paths(Inputs(spark, folder).objects))


def changed_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Live snapshots whose generation matches no cursor entry of their client and platform."""
    inp = Inputs(spark, folder)
    return snaps.changed_snapshots(snaps.resolve_live(snaps.snapshot_paths(inp.objects)), inp.cursor)


def platform_route(spark: SparkSession, folder: str) -> DataFrame:
    """Transform route of every stored object, or 'unrouted'."""
    return snaps.platform_route(Inputs(spark, folder).objects)


def snapshot_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted or rejected (with reason) for every snapshot generation."""
    return quarantine(Inputs(spark, folder).objects)


def snapshot_health_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per client and platform: generations, accepted and rejected counts, upload span, live usability."""
    inp = Inputs(spark, folder)
    from ledgerlens.operators.quarantine import parse_all_platforms

    verdicts = parse_all_platforms(inp.objects)
    live = snaps.resolve_live(snaps.snapshot_paths(inp.objects)).select("object_id", F.lit(True).alias("is_live"))
    j = verdicts.join(live, "object_id", "left")
    return j.groupBy("client_key", "platform").agg(
        F.count(F.lit(1)).alias("generations"),
        F.count_if("accepted").alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
        F.min("uploaded_at").alias("first_upload"),
        F.max("uploaded_at").alias("last_upload"),
        F.coalesce(F.max(F.when(F.col("is_live"), F.col("accepted"))), F.lit(False)).alias("live_accepted"),
    )


def _objects_of(inp: Inputs, platform: str) -> DataFrame:
    """Snapshots of a platform whose body is a JSON object, accepted or not."""
    return parse_platform(inp.objects, platform).where("is_object")


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct order date text of store snapshots, read as the calendar date written."""
    texts = commerce.created_at_texts(_objects_of(Inputs(spark, folder), "tn"))
    return texts.select("created_at", written_date("created_at").alias("order_date"),
                        written_date_readable("created_at").alias("readable"))


def normalize_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct social and video time text, read as a UTC instant."""
    inp = Inputs(spark, folder)
    texts = social.timestamp_texts(_objects_of(inp, "ig"), _objects_of(inp, "tiktok"))
    return texts.select("text", utc_instant("text").alias("instant"))


def month_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct bureau period text as the first day of its month."""
    texts = bureau.period_texts(_objects_of(Inputs(spark, folder), "bcra"))
    return texts.select("periodo", period_month("periodo").alias("month"))


def coerce_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct analytics measure value with its lenient number and strict verdict."""
    return commerce.measure_values(_objects_of(Inputs(spark, folder), "ga"))


def resolve_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Account id and follower count of every TikTok snapshot."""
    return social.resolve_aliases(_objects_of(Inputs(spark, folder), "tiktok"))


# --- platform transforms --------------------------------------------------------------------


def _accepted(spark, folder, platform) -> DataFrame:
    return accepted_platform(Inputs(spark, folder).objects, platform)


def ads_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly ad metrics per campaign month entry of every accepted ads snapshot."""
    return commerce.ads_monthly(_accepted(spark, folder, "meta-ads")).select(
        "object_id", "client_key", "campaign_pos", "month_pos", "month", "campaign_id", "campaign_name", "spend",
        "impressions", "clicks", "inline_link_clicks", "unique_inline_link_clicks", "website_purchases",
        "website_purchase_conversion_value",
    )


def ads_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Click-through rate and return on ad spend of every ads_monthly row."""
    return commerce.ads_efficiency(commerce.ads_monthly(_accepted(spark, folder, "meta-ads"))).select(
        "object_id", "campaign_pos", "month_pos", "ctr", "roas"
    )


def ga_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly analytics sums and ratios of every accepted analytics snapshot."""
    return commerce.ga_monthly(_accepted(spark, folder, "ga")).drop("platform", "generation")


def store_orders(spark: SparkSession, folder: str, only_paid: bool = False) -> DataFrame:
    """Orders of every accepted store snapshot."""
    return commerce.store_orders(_accepted(spark, folder, "tn"), only_paid).select(
        "object_id", "client_key", "order_date", "month", "currency", "total", "subtotal", "discount", "paid"
    )


def store_sales_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales per currency of every accepted store snapshot."""
    return commerce.store_sales_monthly(commerce.store_orders(_accepted(spark, folder, "tn"))).drop(
        "platform", "generation"
    )


def instagram_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """One social metrics row per accepted Instagram snapshot."""
    return social.instagram_metrics(_accepted(spark, folder, "ig")).drop("generation")


def bureau_window(spark: SparkSession, folder: str) -> DataFrame:
    """Lender grades inside each accepted bureau snapshot's twelve-month window."""
    return bureau.bureau_window(_accepted(spark, folder, "bcra")).drop("platform", "generation")


def bureau_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve-month bureau summary of every accepted snapshot that has periods."""
    return bureau.bureau_metrics(_accepted(spark, folder, "bcra")).drop("platform", "generation")


def bureau_features(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve-month bureau features of every accepted snapshot, NULL features without periods."""
    return bureau.bureau_features(_accepted(spark, folder, "bcra")).drop("platform", "generation")


def bureau_score(spark: SparkSession, folder: str) -> DataFrame:
    """0..1 bureau score and risk flags of every accepted bureau snapshot."""
    return bureau.bureau_score(bureau.bureau_features(_accepted(spark, folder, "bcra"))).drop(
        "platform", "generation"
    )


def _catalog_docs(spark, folder) -> DataFrame:
    return _accepted(spark, folder, "merchant")


def catalog_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products of every accepted catalog snapshot, by position."""
    return catalog.catalog_products(_catalog_docs(spark, folder)).select(
        "object_id", "client_key", "position", "source", "offer_id", "id"
    )


def _dedup(spark, folder) -> DataFrame:
    return catalog.catalog_dedup(catalog.catalog_products(_catalog_docs(spark, folder)))


def catalog_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Feed products de-duplicated by key, first occurrence winning."""
    return _dedup(spark, folder).select("object_id", "product_key", "position")


def catalog_publishable(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each de-duplicated feed product has the fields needed to publish it."""
    return catalog.checked_products(catalog.catalog_products(_catalog_docs(spark, folder))).select("object_id", "product_key", "publishable")


def catalog_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Availability flag and stock value of each de-duplicated feed product."""
    return catalog.checked_products(catalog.catalog_products(_catalog_docs(spark, folder))).select("object_id", "product_key", "available",
                                                                "inventory")


def catalog_approval(spark: SparkSession, folder: str) -> DataFrame:
    """Whether issues and destinations leave each de-duplicated feed product approved."""
    return catalog.checked_products(catalog.catalog_products(_catalog_docs(spark, folder))).select("object_id", "product_key", "approved")


def catalog_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog health per accepted catalog snapshot."""
    docs = _catalog_docs(spark, folder)
    checks = catalog.checked_products(catalog.catalog_products(docs))
    return catalog.catalog_metrics(docs, checks).drop("platform", "generation")


def catalog_overlay(spark: SparkSession, folder: str) -> DataFrame:
    """Overlay score and catalog flags of every accepted catalog snapshot."""
    return catalog.catalog_overlay(_catalog_docs(spark, folder)).drop("platform", "generation")


def tiktok_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Every video of every accepted TikTok snapshot."""
    return social.tiktok_videos(_accepted(spark, folder, "tiktok")).select(
        "object_id", "position", "client_key", "fetched_at", "open_id", "video_id", "publish_ts", "duration_sec",
        "view_count", "like_count", "comment_count", "share_count",
    )


def tiktok_rollup_30d(spark: SparkSession, folder: str) -> DataFrame:
    """30-day rollup of every accepted TikTok snapshot."""
    return social.tiktok_rollup_30d(_accepted(spark, folder, "tiktok")).drop("platform", "generation")


def posting_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Posting regularity of every accepted TikTok snapshot's 30-day window."""
    return social.tiktok_rollup_30d(_accepted(spark, folder, "tiktok")).select("object_id", "consistency_score")


def tiktok_observable(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each accepted TikTok snapshot has enough recent activity to be scored."""
    return social.tiktok_rollup_30d(_accepted(spark, folder, "tiktok")).select("object_id", "is_observable_30d")


# --- gold -----------------------------------------------------------------------------------


def replay_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per gold table, client and platform in the replayed gold state."""
    return gold_counts(Inputs(spark, folder).gold)


def gold_scan(spark: SparkSession, folder: str, months_back: int = 24) -> DataFrame:
    """Gold store sales of every client from the first month of the lookback window onward."""
    recent = F.col("part") >= panel.default_bound(months_back=months_back)
    return Inputs(spark, folder).gold.newest("tn_sales_monthly", recent).select(*gold_column_names("tn_sales_monthly"))


# --- panel ----------------------------------------------------------------------------------


def _default_panel_scope(inp: Inputs) -> DataFrame:
    return panel.default_scope(inp.facts)


def _by_client(df: DataFrame) -> DataFrame:
    return df.drop("scope_id")


def panel_ga_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly analytics from the daily table inside the lookback window."""
    daily = panel.ga_daily_months(tables.ga_daily(prepare_session(spark), folder))
    return daily.where(F.col("month") >= panel.default_bound()).select(
        "client_key", "month", "sessions", "transactions", "ga_revenue", "ucr", "ga_aov"
    )


def panel_ga_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly analytics from gold, every month."""
    return panel.ga_gold_months(Inputs(spark, folder).gold["ga_monthly"])


def panel_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Gold store revenue and orders per client and month inside the lookback window."""
    return Inputs(spark, folder).facts.sales.where(F.col("month") >= panel.default_bound())


def panel_ad_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Gold ad spend per client and month, every month."""
    return Inputs(spark, folder).facts.ads


def month_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct client months present in any panel source."""
    inp = Inputs(spark, folder)
    return panel.month_spine(inp.facts, _default_panel_scope(inp)).select("client_key", "month")


def monthly_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly panel of every client with default parameters."""
    inp = Inputs(spark, folder)
    return _by_client(panel.monthly_panel(inp.facts, _default_panel_scope(inp)))


def panel_source_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """Per client, whether analytics come from the daily table or from gold."""
    inp = Inputs(spark, folder)
    return panel.ga_source(inp.ga_daily, inp.gold.clients())


def _default_scored(inp: Inputs) -> DataFrame:
    return scoring.subscores(panel.monthly_panel(inp.facts, _default_panel_scope(inp)), inp.cfg)


def unit_economics(spark: SparkSession, folder: str) -> DataFrame:
    """Ad cost, acquisition cost and return on ad spend of every panel month."""
    return _default_scored(Inputs(spark, folder)).select("client_key", "month", "cost", "cac", "roas")


def benchmark_subscores(spark: SparkSession, folder: str) -> DataFrame:
    """Conversion, ROAS and revenue sub-scores of every panel month."""
    return _default_scored(Inputs(spark, folder)).select("client_key", "month", "conversion_score", "roas_score",
                                                         "sales_score")


def cac_subscore(spark: SparkSession, folder: str) -> DataFrame:
    """Acquisition-cost sub-score of every panel month."""
    return _default_scored(Inputs(spark, folder)).select("client_key", "month", "cac_score")


# --- social ---------------------------------------------------------------------------------


def latest_instagram(spark: SparkSession, folder: str) -> DataFrame:
    """Each client's newest gold Instagram followers and engagement."""
    return Inputs(spark, folder).latest_ig.drop("object_id")


def latest_tiktok(spark: SparkSession, folder: str) -> DataFrame:
    """Each client's newest gold TikTok rollup."""
    return Inputs(spark, folder).latest_tt.drop("object_id")


def tiktok_score(spark: SparkSession, folder: str) -> DataFrame:
    """TikTok score parts of each client's latest rollup."""
    return scoring.tiktok_score(Inputs(spark, folder).latest_tt).drop("is_observable_30d")


def tiktok_guardrails(spark: SparkSession, folder: str) -> DataFrame:
    """Capped and observable-only TikTok score per client."""
    return Inputs(spark, folder).tt_guarded


def social_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each client's Instagram, TikTok and blended social sub-scores from the latest gold rows."""
    inp = Inputs(spark, folder)
    clients = inp.latest_ig.select("client_key").unionByName(inp.latest_tt.select("client_key")).distinct()
    j = clients.join(inp.latest_ig, "client_key", "left").join(inp.tt_guarded, "client_key", "left")
    ig01, present, error = scoring.instagram_score_columns(F.col("followers"), F.col("engagement_rate"),
                                                           F.lit("renormalize"))
    ig = F.when(present & error.isNull(), ig01)
    return j.select("client_key", ig.alias("ig01"), "tt01").withColumn(
        "social01", scoring.blend_columns(F.col("ig01"), F.col("tt01"), F.lit("split"), F.lit("renormalize"))
    )


# --- per-request scoring --------------------------------------------------------------------


def _requests(inp: Inputs) -> DataFrame:
    return score_request_scope(inp.requests, inp.cfg)


def instagram_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """Instagram inputs of every score request: the caller's pair, else the latest gold row."""
    inp = Inputs(spark, folder)
    return scoring.instagram_inputs(_requests(inp), inp.latest_ig).select(
        F.col("scope_id").alias("request_id"), "client_key", "followers", "engagement", "source"
    )


def _social(inp: Inputs) -> DataFrame:
    return scoring.social_parts(_requests(inp), inp.latest_ig, inp.tt_guarded)


def instagram_score(spark: SparkSession, folder: str) -> DataFrame:
    """Instagram sub-score, presence and error of every score request."""
    return _social(Inputs(spark, folder)).select(F.col("scope_id").alias("request_id"), "ig01", "present",
                                                 F.col("ig_error").alias("error"))


def social_blend(spark: SparkSession, folder: str) -> DataFrame:
    """Blended social component of every score request without Instagram error."""
    return _social(Inputs(spark, folder)).where(F.col("ig_error").isNull()).select(
        F.col("scope_id").alias("request_id"), "ig", "tt", "social01"
    )


def monthly_score(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly score of every panel month of every score request (renormalised without Instagram)."""
    inp = Inputs(spark, folder)
    scope = _requests(inp)
    parts = score_parts(inp, scope)
    return scoring.monthly_scores(parts["scored"], parts["social"], inp.cfg).select(
        F.col("scope_id").alias("request_id"), "month", "score01", "score100"
    )


def client_score_summary(spark: SparkSession, folder: str, method: str = "mean_last_n") -> DataFrame:
    """Mean of the last N monthly scores (or the latest) per score request, 0..100."""
    inp = Inputs(spark, folder)
    scope = _requests(inp)
    parts = score_parts(inp, scope)
    monthly = scoring.monthly_scores(parts["scored"], parts["social"], inp.cfg)
    summary = scoring.score_summary(monthly, scope, method)
    valid = parts["social"].where(F.col("ig_error").isNull()).select("scope_id")
    return valid.join(summary, "scope_id", "left").select(
        F.col("scope_id").alias("request_id"), F.coalesce("summary100", F.lit(0.0)).alias("summary100")
    )


def base_score(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed-weight base score over the last N panel rows of every score request."""
    inp = Inputs(spark, folder)
    return score_parts(inp, _requests(inp))["base"].select(
        F.col("scope_id").alias("request_id"), "base01", "rows_used"
    )


def _scored_requests(inp: Inputs, overlays: bool) -> DataFrame:
    return score_scope(inp, _requests(inp), overlays=overlays).withColumnRenamed("scope_id", "request_id")


def score_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every score request (no overlays), NULL with an error when it cannot be scored."""
    return _scored_requests(Inputs(spark, folder), False).select("request_id", "client_key", "score", "error")


def score_with_overlays(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every score request with catalog and bureau overlays and bureau risk caps."""
    return _scored_requests(Inputs(spark, folder), True).select(
        "request_id", "client_key", "base01", "final01", "score", "flags"
    )


def overlay_blend(spark: SparkSession, folder: str) -> DataFrame:
    """Base score blended with the overlays present, per score request with a base score."""
    s = _scored_requests(Inputs(spark, folder), True)
    return s.where(F.col("base01").isNotNull()).select("request_id", "base01", "merchant01", "bcra01",
                                                       F.col("blended01"))


def risk_caps(spark: SparkSession, folder: str) -> DataFrame:
    """Blended score capped by bureau risk flags."""
    s = _scored_requests(Inputs(spark, folder), True)
    return s.where(F.col("base01").isNotNull()).select("request_id", F.col("final01").alias("capped01"), "cap")


def final_score(spark: SparkSession, folder: str) -> DataFrame:
    """Capped score scaled to an integer 1..1000."""
    s = _scored_requests(Inputs(spark, folder), True)
    return s.where(F.col("base01").isNotNull()).select("request_id", "score")


def score_trend(spark: SparkSession, folder: str, drop: int = 100) -> DataFrame:
    """Change of each client's final score since its scored request before, flagging falls of ``drop`` points or more."""
    inp = Inputs(spark, folder)
    scored = _scored_requests(inp, True).where(F.col("base01").isNotNull()).select("request_id", "score").distinct()
    asked = inp.requests.select("request_id", "client_key", "requested_at").distinct()
    before = F.lag("score").over(Window.partitionBy("client_key").orderBy("requested_at", "request_id"))
    return asked.join(scored, "request_id").withColumn("previous_score", before).withColumn(
        "change", F.col("score") - F.col("previous_score")
    ).withColumn("sudden_drop", F.coalesce(F.col("change") <= -drop, F.lit(False)))


def breakdown(inp: Inputs) -> DataFrame:
    """Per score request: base, social parts, overlays, flags, final score and error."""
    return _scored_requests(inp, True).select(
        "request_id", "client_key", "base01", F.col("ig").alias("ig01"), "tt01", "social01", "merchant01", "bcra01", "flags",
        "final01", "score", "error",
    )


# --- portfolio ------------------------------------------------------------------------------

RRSS_POLICIES = ("renormalize", "neutral", "zero")
BLEND_POLICIES = ("split", "best", "ig_only", "tt_only")


def _panel_clients(inp: Inputs) -> DataFrame:
    """Every client with a panel row; written, since a scoring plan names its clients many times."""
    clients = panel.monthly_panel(inp.facts, _default_panel_scope(inp)).select("client_key").distinct()
    return materialize(clients, inp.work_folder, "panel_clients")


def score_policy_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Default score of every client with a panel under each Instagram and blend policy."""
    inp = Inputs(spark, folder)
    clients = _panel_clients(inp)
    policies = F.array(*[
        F.struct(F.lit(r).alias("rrss_policy"), F.lit(b).alias("blend_policy"))
        for r in RRSS_POLICIES for b in BLEND_POLICIES
    ])
    scope = (
        client_scope(clients, inp.cfg).drop("rrss_policy", "blend_policy")
        .withColumn("p", F.explode(policies)).select("*", "p.*").drop("p")
        .withColumn("scope_id", F.struct("client_key", "rrss_policy", "blend_policy"))
    )
    scored = score_scope(inp, scope)
    return scored.select("scope_id.client_key", "scope_id.rrss_policy", "scope_id.blend_policy", "score")


def default_client_scores(inp: Inputs) -> DataFrame:
    """Default score (renormalize, split) of every client with at least one panel row."""
    return score_scope(inp, client_scope(_panel_clients(inp), inp.cfg)).select("client_key", "score")


QUANTILES = (0.01, 0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99)


def score_distribution_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate portfolio score quantiles (rank error within 1% of the population) and exact size."""
    scores = default_client_scores(Inputs(spark, folder)).where(F.col("score").isNotNull())
    agg = scores.agg(
        F.percentile_approx("score", list(QUANTILES), 10_000).alias("values"), F.count(F.lit(1)).alias("clients")
    )
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    return agg.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))).alias("z"),
                      "clients").select(F.col("z.q").alias("q"), F.col("z.value").cast("bigint").alias("value"),
                                        "clients")


def distinct_orders_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per client: approximate number of distinct order ids across all store generations, and exact occurrences."""
    from ledgerlens.operators.quarantine import store_order_list

    tn = _objects_of(Inputs(spark, folder), "tn")
    ids = tn.select("client_key", F.explode(store_order_list(F.col("doc"))).alias("o")).select(
        "client_key", F.col("o.id").alias("id")
    ).where(F.col("id").isNotNull())
    return ids.groupBy("client_key").agg(
        F.approx_count_distinct("id", 0.02).alias("distinct_orders"), F.count(F.lit(1)).alias("order_occurrences")
    )


def currency_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per client, month and currency of gold store sales: revenue, orders and share of the month's revenue.

    The panel adds currencies without conversion, so a client selling in
    several currencies gets a revenue figure that mixes units; this report
    shows how much of each month that concerns.  The share is NULL when the
    month's revenue is 0.
    """
    from pyspark.sql import Window

    gold = Inputs(spark, folder).gold["tn_sales_monthly"]
    per = gold.groupBy("client_key", "month", "currency").agg(
        F.sum("gross_revenue").alias("gross_revenue"), F.sum("orders").alias("orders")
    )
    total = F.sum("gross_revenue").over(Window.partitionBy("client_key", "month"))
    return per.withColumn("revenue_share", F.when(total != 0, F.col("gross_revenue") / total))


def request_platforms(spark: SparkSession, folder: str) -> DataFrame:
    """Platform list of every refresh request, NULL meaning detection."""
    from ledgerlens.sources.requests import parse_platform_argument

    r = Inputs(spark, folder).requests.where(F.col("entry") == "refresh").dropDuplicates(["request_id"])
    return r.select("request_id", "client_key", parse_platform_argument(F.col("platforms")).alias("platforms"))


# --- histories ------------------------------------------------------------------------------


def sales_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly store sales from distinct orders, beside what gold holds after late orders replaced whole months."""
    gold = Inputs(spark, folder).gold
    return commerce.restated_sales(commerce.store_orders(gold.accepted("tn")), gold["tn_sales_monthly"])


def new_arrears(spark: SparkSession, folder: str) -> DataFrame:
    """Each month in which a lender of a client turned bad, over all registry snapshots."""
    return bureau.new_arrears(bureau.lender_history(Inputs(spark, folder).gold.accepted("bcra")))


def follower_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Net follower change over 30 days behind every stored Instagram and TikTok count."""
    gold = Inputs(spark, folder).gold
    counts = [gold[table].select("client_key", "platform", "fetched_at", "followers") for table in ("social_metrics", "tiktok_merchant_metrics")]
    return social.follower_growth(counts[0].unionAll(counts[1]))
