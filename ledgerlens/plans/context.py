"""Inputs of a run: the raw tables of one folder, stored gold, and the frames derived from them.

Gold is brought up to date when it is first used, so only snapshots that no
run has met are parsed.  Derived frames (monthly facts, latest social rows)
are built once per ``Inputs``, so a job that needs them in several places
plans them once.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_AS_OF, ScoringConfig
from ledgerlens.operators import panel, scoring
from ledgerlens.plans.gold import TransformClock
from ledgerlens.plans.store import LAYOUT, GoldStore
from ledgerlens.session import input_tag, job_folder, materialize, prepare_session, run_folder
from ledgerlens.sources import tables


class Inputs:
    """The four raw tables of ``folder`` and everything derived from them.

    Stored tables lie under ``store_root``, or else under ``spark.checkpoint.dir`` in a folder for these inputs.
    """

    def __init__(self, spark: SparkSession, folder: str, clock: TransformClock = TransformClock(),
                 cfg: ScoringConfig = ScoringConfig(), store_root: str | None = None):
        self.spark = prepare_session(spark)
        self.folder = folder
        self.clock = clock
        self.cfg = cfg
        self.store_root = store_root

    @cached_property
    def objects(self) -> DataFrame:
        return tables.snapshot_objects(self.spark, self.folder)

    @cached_property
    def cursor(self) -> DataFrame:
        return tables.snapshot_cursor(self.spark, self.folder)

    @cached_property
    def ga_daily(self) -> DataFrame:
        return tables.ga_daily(self.spark, self.folder)

    @cached_property
    def requests(self) -> DataFrame:
        return tables.run_requests(self.spark, self.folder)

    @cached_property
    def work_folder(self) -> str:
        """This run's folder for written intermediate tables (under ``spark.checkpoint.dir``)."""
        return run_folder(self.spark)

    @cached_property
    def _default_root(self) -> str:
        # The oldest object stays the same while a table grows, and tells it from another one put in its place.
        oldest = self.objects.agg(F.min(F.struct("generation", "object_id", "path", "size_bytes"))).first()[0]
        return job_folder(self.spark, os.path.join("gold", LAYOUT, input_tag(f"{self.folder}#{oldest}")))

    def job_root(self, job: str) -> str:
        """Where a job keeps tables of its own: in ``store_root``, which jobs share, or in a folder for the job."""
        return self.store_root or os.path.join(self._default_root, "jobs", job)

    @cached_property
    def gold(self) -> GoldStore:
        """The stored gold tables, up to date with the landing bucket."""
        store = GoldStore(self.spark, self.store_root or self._default_root, self.clock)
        store.update(self.objects)
        return store

    def _facts(self) -> panel.MonthlyFacts:
        return panel.MonthlyFacts.of(self.gold, panel.ga_daily_months(self.ga_daily), panel.daily_invalid_clients(self.ga_daily))

    @cached_property
    def facts(self) -> panel.MonthlyFacts:
        """Monthly facts of every source, written once."""
        return self._facts().written(self.work_folder)

    @cached_property
    def _latest_social(self) -> DataFrame:
        ig = scoring.latest_instagram(self.gold["social_metrics"])
        tt = scoring.latest_tiktok(self.gold["tiktok_merchant_metrics"])
        both = ig.select("client_key", F.struct(*[c for c in ig.columns if c != "client_key"]).alias("ig")).join(
            tt.select("client_key", F.struct(*[c for c in tt.columns if c != "client_key"]).alias("tt")),
            "client_key", "full")
        return materialize(both, self.work_folder, "latest_social")

    @cached_property
    def latest_ig(self) -> DataFrame:
        return self._latest_social.where(F.col("ig").isNotNull()).select("client_key", "ig.*")

    @cached_property
    def latest_tt(self) -> DataFrame:
        return self._latest_social.where(F.col("tt").isNotNull()).select("client_key", "tt.*")

    @cached_property
    def tt_guarded(self) -> DataFrame:
        return scoring.tiktok_guardrails(scoring.tiktok_score(self.latest_tt), self.cfg)


def score_request_scope(requests: DataFrame, cfg: ScoringConfig = ScoringConfig()) -> DataFrame:
    """One scope per distinct score request, with its parameters and defaults applied.

    The request's UTC date is its ``as_of``; copies of a request (same id) count once.
    """
    r = requests.where(F.col("entry") == "score").dropDuplicates(["request_id"])
    as_of = F.to_date("requested_at")
    months_back = F.coalesce(F.col("months_back"), F.lit(cfg.months_back))
    return r.select(
        F.col("request_id").alias("scope_id"), "request_id", "client_key", "requested_at",
        as_of.alias("as_of"),
        panel.lookback_bound(as_of, months_back).alias("bound"),
        F.coalesce(F.col("aggregate_last_n"), F.lit(cfg.aggregate_last_n)).alias("aggregate_last_n"),
        F.coalesce(F.col("ga_fallback_aov"), F.lit(cfg.ga_fallback_aov)).alias("ga_fallback_aov"),
        F.coalesce(F.col("rrss_policy"), F.lit(cfg.rrss_policy)).alias("rrss_policy"),
        F.coalesce(F.col("blend_policy"), F.lit(cfg.blend_policy)).alias("blend_policy"),
        "followers_override", "engagement_override",
    )


def client_scope(clients: DataFrame, cfg: ScoringConfig = ScoringConfig(), as_of=DEFAULT_AS_OF,
                 rrss_policy: str | None = None, blend_policy: str | None = None) -> DataFrame:
    """One scope per client with fixed parameters and no overrides; scope_id is the client key.

    ``as_of`` is a date or a column of ``clients``.
    """
    as_of = F.col(as_of) if isinstance(as_of, str) else F.lit(as_of)
    return clients.select(
        F.col("client_key").alias("scope_id"), "client_key",
        as_of.alias("as_of"),
        panel.lookback_bound(as_of, F.lit(cfg.months_back)).alias("bound"),
        F.lit(cfg.aggregate_last_n).alias("aggregate_last_n"),
        F.lit(float(cfg.ga_fallback_aov)).alias("ga_fallback_aov"),
        F.lit(rrss_policy or cfg.rrss_policy).alias("rrss_policy"),
        F.lit(blend_policy or cfg.blend_policy).alias("blend_policy"),
        F.lit(None).cast("bigint").alias("followers_override"),
        F.lit(None).cast("double").alias("engagement_override"),
    )
