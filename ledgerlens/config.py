"""Thresholds, weights and defaults of the scoring model, in one place."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Logical platforms, and the landing directory names that feed them.
PLATFORMS = ("tn", "ga", "meta-ads", "ig", "bcra", "merchant", "tiktok")
DIR_TO_PLATFORM = {
    "tiendanube": "tn",
    "ga": "ga",
    "meta-ads": "meta-ads",
    "ig": "ig",
    "instagram": "ig",
    "bcra": "bcra",
    "merchant": "merchant",
    "tiktok": "tiktok",
}
# For a platform fed by several directories, the first existing one is used.
DIR_RANK = {"ig": 0, "instagram": 1}
SNAPSHOT_FILE = "snapshot-latest.json"
LANDING_ROOT = "landing"

DEFAULT_AS_OF = dt.date(2026, 1, 1)
DEFAULT_NOW = dt.datetime(2026, 1, 1, 0, 0, 0)


@dataclass(frozen=True)
class ScoringConfig:
    """Scoring parameters; the defaults are the production model."""

    months_back: int = 24
    aggregate_last_n: int = 12
    ga_fallback_aov: float = 0.0
    rrss_policy: str = "renormalize"
    blend_policy: str = "split"
    # Monthly weights: sales, roas, conversion, cac, social.
    w_sales: float = 0.35
    w_roas: float = 0.20
    w_conversion: float = 0.15
    w_cac: float = 0.15
    w_social: float = 0.15
    # Ramps: floor and benchmark of each sub-score.
    conversion_floor: float = 0.005
    conversion_benchmark: float = 0.006
    roas_floor: float = 1.5
    roas_benchmark: float = 2.5
    revenue_floor: float = 5_000_000.0
    revenue_benchmark: float = 20_000_000.0
    # CAC: full score up to cac_ideal, none from cac_max (10% and 25% of a 50,000 order).
    cac_ideal: float = 5_000.0
    cac_max: float = 12_500.0
    # Overlays.
    w_merchant: float = 0.08
    w_bureau: float = 0.07
    cap_critical: float = 0.35
    cap_high_risk: float = 0.55
    # TikTok.
    tiktok_cap: float = 0.35
    tiktok_min_videos: int = 3
    tiktok_min_views: int = 1000
