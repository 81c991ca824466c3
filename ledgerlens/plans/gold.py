"""Gold tables: the registry of transforms, and the newest row of each key.

Every accepted snapshot generation yields gold rows through its platform's
transform.  Applying the generations in order, each upserting on the table
key, leaves for every key the row of the greatest generation (and, inside
one snapshot, the last row by position).  ``newest_per_key`` computes that
state directly as one grouped ``max_by`` per table: partial aggregation runs
map-side, so a client with a third of all snapshots still shuffles only one
row per key and map task.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_AS_OF, DEFAULT_NOW
from ledgerlens.operators import bureau, catalog, commerce, social
from ledgerlens.schemas import GOLD_KEYS, gold_column_names

LINEAGE = ("source_generation", "source_position")
POSITION_SHIFT = 1 << 32  # packs (campaign position, month position) into one ordering value


@dataclass(frozen=True)
class TransformClock:
    """Wall-clock values the transforms default to: ``now`` for missing instants, ``today`` for dates."""

    now: dt.datetime = DEFAULT_NOW
    today: dt.date = DEFAULT_AS_OF


TABLE_PLATFORM = {
    "ads_monthly": "meta-ads",
    "ga_monthly": "ga",
    "tn_sales_monthly": "tn",
    "social_metrics": "ig",
    "bcra_metrics": "bcra",
    "merchant_metrics": "merchant",
    "tiktok_video_metrics": "tiktok",
    "tiktok_merchant_metrics": "tiktok",
}


def _finish(df: DataFrame, table: str, position=None) -> DataFrame:
    pos = F.lit(0).cast("bigint") if position is None else position.cast("bigint")
    return df.select(
        "object_id", *gold_column_names(table),
        F.col("generation").alias("source_generation"), pos.alias("source_position"),
    )


def transform_table(table: str, acc: DataFrame, clock: TransformClock = TransformClock()) -> DataFrame:
    """Gold rows of one table from ``acc``, accepted snapshots of the table's platform with their ``doc``."""
    if table == "ads_monthly":
        rows = commerce.ads_efficiency(commerce.ads_monthly(acc))
        return _finish(rows, table, F.col("campaign_pos").cast("bigint") * POSITION_SHIFT + F.col("month_pos"))
    if table == "ga_monthly":
        return _finish(commerce.ga_monthly(acc), table)
    if table == "tn_sales_monthly":
        return _finish(commerce.store_sales_monthly(commerce.store_orders(acc)), table)
    if table == "social_metrics":
        return _finish(social.instagram_metrics(acc, clock.now), table)
    if table == "bcra_metrics":
        return _finish(bureau.bureau_metrics(acc), table)
    if table == "merchant_metrics":
        checks = catalog.checked_products(catalog.catalog_products(acc))
        return _finish(catalog.catalog_metrics(acc, checks, clock.today), table)
    if table == "tiktok_video_metrics":
        return _finish(social.tiktok_videos(acc, clock.now), table, F.col("position"))
    if table == "tiktok_merchant_metrics":
        return _finish(social.tiktok_rollup_30d(acc, clock.now), table)
    raise ValueError(f"unknown gold table {table!r}")


def newest_per_key(rows: DataFrame, table: str, order: tuple[str, ...] = LINEAGE) -> DataFrame:
    """Keep, per gold key (NULLs matching), the row that is last by ``order``, as a rule by (generation, position)."""
    keys = list(GOLD_KEYS[table])
    values = [c for c in rows.columns if c not in keys]
    best = F.max_by(F.struct(*values), F.struct(*[F.col(c) for c in order]))
    return rows.groupBy(*keys).agg(best.alias("w")).select(*keys, "w.*")


def gold_counts(state: dict[str, DataFrame]) -> DataFrame:
    """Rows held per gold table, client and platform."""
    frames = [
        df.groupBy("client_key", "platform").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(t).alias("gold_table"), "client_key", "platform", "rows")
        for t, df in state.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
