"""Declared schemas: the JSON payload of each platform and the gold tables.

Payload schemas use text leaves: numbers arrive bare or quoted, and a text
field accepts both (a double field would turn ``"1.5"`` into NULL).  Where a
number and the same digits as text count differently, the leaf is a Variant.
Values are cast afterwards by ``ledgerlens.functions.normalize``.
"""

from __future__ import annotations

from pyspark.sql import types as T

_ORDER = (
    "struct<id: string, created_at: string, payment_status: string, currency: string, total: string, "
    "subtotal: string, discount: string, discount_gateway: string>"
)

PAYLOAD_SCHEMAS = {
    "tn": f"fetched_at string, ventas array<{_ORDER}>, ventas_diarias map<string, array<{_ORDER}>>",
    # Daily entries as maps so that an absent key can be told from a JSON null.
    "ga": "fetched_at string, series struct<daily: array<map<string, string>>>",
    "meta-ads": (
        "fetched_at string, metrics array<struct<campaign_id: string, campaign_name: string, "
        "months: array<struct<month: string, days: array<struct<spend: string, impressions: variant, "
        "clicks: variant, inline_link_clicks: variant, unique_inline_link_clicks: variant, "
        "website_purchases: variant, website_purchase_conversion_value: string>>>>>>"
    ),
    "ig": (
        "fetched_at string, timestamp string, username string, followers variant, engagementRate string, "
        "reach variant, impressions variant, likes variant, views variant, profile_views variant, "
        "accounts_engaged variant, total_interactions variant, media_count variant"
    ),
    "bcra": (
        "fetched_at string, historicas struct<periodos: array<struct<periodo: string, "
        "entidades: array<struct<entidad: string, situacion: variant>>>>>"
    ),
    # Product lists change shape and may be very large: their JSON text is kept here, and the catalog operators read
    # one product at a time.
    "merchant": "fetched_at string, endDate string, metrics map<string, string>, products string, items string",
    "tiktok": (
        "fetched_at string, user_info struct<open_id: string, openId: string>, "
        "user_stats struct<follower_count: string, followers: string>, "
        "videos array<struct<id: string, video_id: string, create_time: string, publish_time: string, "
        "publish_ts: string, duration: variant, duration_sec: variant, view_count: variant, views: variant, "
        "like_count: variant, likes: variant, comment_count: variant, comments: variant, share_count: variant, "
        "shares: variant>>"
    ),
}

IG_COUNTERS = (
    "followers", "reach", "impressions", "likes", "views", "profile_views", "accounts_engaged",
    "total_interactions", "media_count",
)
ADS_DOUBLE_MEASURES = ("spend", "website_purchase_conversion_value")
ADS_LONG_MEASURES = (
    "impressions", "clicks", "inline_link_clicks", "unique_inline_link_clicks", "website_purchases",
)
# TikTok counters: output name and the payload aliases in order of precedence.
TIKTOK_COUNTERS = (
    ("duration_sec", ("duration", "duration_sec")),
    ("view_count", ("view_count", "views")),
    ("like_count", ("like_count", "likes")),
    ("comment_count", ("comment_count", "comments")),
    ("share_count", ("share_count", "shares")),
)


def _struct(ddl: str) -> T.StructType:
    return T.StructType.fromDDL(ddl)


GOLD_COLUMNS = {
    "ads_monthly": (
        "client_key string, platform string, month date, campaign_id string, campaign_name string, "
        "spend double, impressions bigint, clicks bigint, inline_link_clicks bigint, "
        "unique_inline_link_clicks bigint, website_purchases bigint, website_purchase_conversion_value double, "
        "ctr double, roas double"
    ),
    "ga_monthly": (
        "client_key string, platform string, month date, sessions bigint, transactions bigint, "
        "purchaseRevenue double, averagePurchaseRevenue double, purchaseConversionRate double"
    ),
    "tn_sales_monthly": (
        "client_key string, platform string, month date, currency string, orders bigint, gross_revenue double, "
        "subtotal double, discount double, paid bigint, avg_order_value double"
    ),
    "social_metrics": (
        "client_key string, platform string, fetched_at timestamp, metric_timestamp timestamp, username string, "
        "followers bigint, engagement_rate double, reach bigint, impressions bigint, likes bigint, views bigint, "
        "profile_views bigint, accounts_engaged bigint, total_interactions bigint, media_count bigint, "
        "updated_at timestamp"
    ),
    "bcra_metrics": (
        "client_key string, platform string, as_of_month date, fetched_at timestamp, worst_situation_12m bigint, "
        "months_bad_12m bigint, entity_count_12m bigint"
    ),
    "merchant_metrics": (
        "client_key string, platform string, as_of_date date, fetched_at timestamp, n_products bigint, "
        "product_status_ok_share double, inventory_score double, in_stock_share double, merchant_basic double"
    ),
    "tiktok_video_metrics": (
        "client_key string, platform string, fetched_at timestamp, open_id string, video_id string, "
        "publish_ts timestamp, duration_sec bigint, view_count bigint, like_count bigint, comment_count bigint, "
        "share_count bigint"
    ),
    "tiktok_merchant_metrics": (
        "client_key string, platform string, as_of_date date, fetched_at timestamp, open_id string, "
        "videos_last_30d bigint, views_30d bigint, likes_30d bigint, comments_30d bigint, shares_30d bigint, "
        "er_30d double, comment_rate_30d double, share_rate_30d double, posts_last_28d bigint, "
        "consistency_score double, followers bigint, views_per_follower double, is_observable_30d boolean"
    ),
}

GOLD_KEYS = {
    "ads_monthly": ("client_key", "platform", "month", "campaign_id"),
    "ga_monthly": ("client_key", "platform", "month"),
    "tn_sales_monthly": ("client_key", "platform", "month", "currency"),
    "social_metrics": ("client_key", "platform", "fetched_at"),
    "bcra_metrics": ("client_key", "platform", "as_of_month"),
    "merchant_metrics": ("client_key", "platform", "as_of_date"),
    "tiktok_video_metrics": ("client_key", "platform", "video_id", "fetched_at"),
    "tiktok_merchant_metrics": ("client_key", "platform", "as_of_date"),
}

# Partition column of each stored gold table; social and video tables partition on the date of fetched_at.
GOLD_PARTITION = {
    "ads_monthly": "month",
    "ga_monthly": "month",
    "tn_sales_monthly": "month",
    "social_metrics": "fetched_date",
    "bcra_metrics": "as_of_month",
    "merchant_metrics": "as_of_date",
    "tiktok_video_metrics": "fetched_date",
    "tiktok_merchant_metrics": "as_of_date",
}

GOLD_TABLES = tuple(GOLD_COLUMNS)

# Lineage kept with every gold row: the snapshot generation that produced it and
# the row's position in that snapshot, which orders producers when keys meet.
LINEAGE_COLUMNS = "source_generation bigint, source_position bigint"


def gold_schema(table: str, with_lineage: bool = True) -> T.StructType:
    ddl = GOLD_COLUMNS[table] + (", " + LINEAGE_COLUMNS if with_lineage else "")
    return _struct(ddl)


def gold_column_names(table: str) -> list[str]:
    return [f.name for f in gold_schema(table, with_lineage=False).fields]


SCORE_TABLE = "client_key string, score bigint"
CURSOR_TABLE = "client_key string, platform string, last_generation string, last_updated timestamp"
