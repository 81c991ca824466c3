"""Instagram and TikTok transforms.

A TikTok snapshot carries its recent videos in one array, so the 30-day
rollup and the posting-consistency measure are computed inside the row with
higher-order functions: filter to the window, sort the publish instants,
take consecutive gaps.  No shuffle is needed, whatever the number of
snapshots per account.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULT_NOW
from ledgerlens.functions.math import ratio_or_zero
from ledgerlens.functions.normalize import (
    first_nonzero_long,
    first_present,
    lenient_double,
    lenient_long,
    utc_instant,
    utc_literal,
)
from ledgerlens.schemas import IG_COUNTERS, TIKTOK_COUNTERS

SNAP = ("object_id", "client_key", "platform", "generation")
MICROS_PER_DAY = 86_400_000_000.0


def _ts(now: dt.datetime) -> Column:
    return utc_literal(now)


def instagram_metrics(accepted_ig: DataFrame, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """One social metrics row per accepted Instagram snapshot, counters defaulting to 0.

    ``fetched_at`` falls back to the metric timestamp, then to ``now``
    (naive datetimes are read as UTC).  Values are not range-checked here.
    """
    d = F.col("doc")
    metric_ts = utc_instant(d["timestamp"])
    return accepted_ig.select(
        "object_id", "client_key", F.lit("ig").alias("platform"), "generation",
        F.coalesce(utc_instant(d["fetched_at"]), metric_ts, _ts(now)).alias("fetched_at"),
        metric_ts.alias("metric_timestamp"),
        d["username"].alias("username"),
        *[lenient_long(d[c]).alias(c) for c in IG_COUNTERS[:1]],
        lenient_double(d["engagementRate"]).alias("engagement_rate"),
        *[lenient_long(d[c]).alias(c) for c in IG_COUNTERS[1:]],
        _ts(now).alias("updated_at"),
    )


def open_id(doc: Column) -> Column:
    """Account id: first non-empty of user_info.open_id, user_info.openId, else ''."""
    return F.coalesce(first_present(doc["user_info"]["open_id"], doc["user_info"]["openId"]), F.lit(""))


def followers(doc: Column) -> Column:
    """Follower count: first non-empty, non-zero of user_stats.follower_count, user_stats.followers, else 0."""
    return first_nonzero_long(doc["user_stats"]["follower_count"], doc["user_stats"]["followers"])


def resolve_aliases(tiktok: DataFrame) -> DataFrame:
    """Account id and follower count of every TikTok snapshot."""
    return tiktok.select("object_id", "client_key", open_id(F.col("doc")).alias("open_id"),
                         followers(F.col("doc")).alias("followers"))


def publish_instant(text: Column, epoch_seconds: bool = False) -> Column:
    """Publish time of a video: an ISO 8601 text as a UTC instant.

    Epoch seconds give NULL (the video then falls outside every window)
    unless ``epoch_seconds`` is set, in which case an all-digit text is read
    as seconds since 1970-01-01 UTC.
    """
    iso = utc_instant(text)
    if not epoch_seconds:
        return iso
    digits = F.trim(text)
    return F.coalesce(iso, F.when(digits.rlike(r"^[0-9]{1,12}$"), F.timestamp_seconds(digits.cast("bigint"))))


def _video(v: Column, epoch_seconds: bool = False) -> Column:
    """One payload video with aliases resolved."""
    fields = [
        F.coalesce(first_present(v["id"], v["video_id"]), F.lit("")).alias("video_id"),
        publish_instant(first_present(v["create_time"], v["publish_time"], v["publish_ts"]), epoch_seconds)
        .alias("publish_ts"),
    ]
    fields += [first_nonzero_long(*[v[a] for a in aliases]).alias(name) for name, aliases in TIKTOK_COUNTERS]
    return F.struct(*fields)


def fetched_at(doc: Column, now: dt.datetime = DEFAULT_NOW) -> Column:
    return F.coalesce(utc_instant(doc["fetched_at"]), _ts(now))


def tiktok_videos(accepted_tiktok: DataFrame, now: dt.datetime = DEFAULT_NOW,
                  epoch_seconds: bool = False) -> DataFrame:
    """One row per video of every accepted TikTok snapshot, with its position; no de-duplication."""
    d = F.col("doc")
    return accepted_tiktok.select(
        *SNAP,
        fetched_at(d, now).alias("fetched_at"),
        open_id(d).alias("open_id"),
        F.posexplode(F.transform(d["videos"], lambda v: _video(v, epoch_seconds))).alias("position", "v"),
    ).select(*SNAP, "position", "fetched_at", "open_id", "v.*")


def gap_consistency(instants_micros: Column) -> Column:
    """Regularity of posting from an array of publish instants (microseconds).

    Gaps in days between consecutive sorted instants; with fewer than two
    gaps the score is 0; otherwise ``clip(1 - stddev_pop / mean)``, 0 when the
    mean is 0.
    """
    # One-element arrays bind the sorted instants and the mean gap, so that each is computed once.
    def score(ts: Column) -> Column:
        gaps = F.size(ts) - 1
        mean = (F.get(ts, gaps) - F.get(ts, 0)).cast("double") / F.lit(MICROS_PER_DAY) / gaps

        def spread(mean: Column) -> Column:
            def add(state: Column, at: Column) -> Column:
                off = (at - state["before"]).cast("double") / F.lit(MICROS_PER_DAY) - mean
                return F.struct(at.alias("before"), (state["squares"] + off * off).alias("squares"))

            start = F.struct(F.get(ts, 0).alias("before"), F.lit(0.0).alias("squares"))
            squares = F.aggregate(F.slice(ts, F.lit(2), gaps), start, add)["squares"]
            return F.greatest(F.lit(0.0), F.lit(1.0) - F.sqrt(squares / gaps) / mean)

        return F.when((gaps < 2) | (mean == 0), F.lit(0.0)).otherwise(F.get(F.transform(F.array(mean), spread), 0))

    return F.get(F.transform(F.array(F.array_sort(instants_micros)), score), 0)


def tiktok_rollup_30d(accepted_tiktok: DataFrame, now: dt.datetime = DEFAULT_NOW, min_videos: int = 3,
                      min_views: int = 1000, epoch_seconds: bool = False) -> DataFrame:
    """30-day rollup of every accepted TikTok snapshot, from videos published in
    ``[fetched_at - 30 days, fetched_at]`` (both ends included)."""
    d = F.col("doc")
    base = accepted_tiktok.select(
        *SNAP,
        fetched_at(d, now).alias("fetched_at"),
        open_id(d).alias("open_id"),
        followers(d).alias("followers"),
        F.coalesce(F.transform(d["videos"], lambda v: _video(v, epoch_seconds)), F.array()).alias("videos"),
    )
    lo = F.col("fetched_at") - F.expr("INTERVAL 30 DAYS")
    win = F.filter("videos", lambda v: (v["publish_ts"] >= lo) & (v["publish_ts"] <= F.col("fetched_at")))

    def total(name):
        return F.aggregate(win, F.lit(0).cast("bigint"), lambda a, v: a + v[name])

    rolled = base.select(
        *SNAP, "fetched_at", "open_id", "followers",
        F.size(win).cast("bigint").alias("videos_last_30d"),
        total("view_count").alias("views_30d"),
        total("like_count").alias("likes_30d"),
        total("comment_count").alias("comments_30d"),
        total("share_count").alias("shares_30d"),
        gap_consistency(F.transform(win, lambda v: F.unix_micros(v["publish_ts"]))).alias("consistency_score"),
    )
    return rolled.select(
        *SNAP,
        F.to_date("fetched_at").alias("as_of_date"),
        "fetched_at", "open_id", "videos_last_30d", "views_30d", "likes_30d", "comments_30d", "shares_30d",
        ratio_or_zero(F.col("likes_30d") + F.col("comments_30d") + F.col("shares_30d"), "views_30d").alias("er_30d"),
        ratio_or_zero("comments_30d", "views_30d").alias("comment_rate_30d"),
        ratio_or_zero("shares_30d", "views_30d").alias("share_rate_30d"),
        F.col("videos_last_30d").alias("posts_last_28d"),
        "consistency_score", "followers",
        ratio_or_zero("views_30d", "followers").alias("views_per_follower"),
        ((F.col("videos_last_30d") >= min_videos) & (F.col("views_30d") >= min_views)).alias("is_observable_30d"),
    )


def timestamp_texts(ig_objects: DataFrame, tiktok_objects: DataFrame) -> DataFrame:
    """Every distinct social and video time text of snapshots that are JSON objects."""
    ig = ig_objects.select(F.explode(F.array("doc.fetched_at", "doc.timestamp")).alias("text"))
    tt_fetch = tiktok_objects.select(F.col("doc.fetched_at").alias("text"))
    tt_videos = tiktok_objects.select(F.explode("doc.videos").alias("v")).select(
        F.explode(F.array("v.create_time", "v.publish_time", "v.publish_ts")).alias("text")
    )
    return ig.unionByName(tt_fetch).unionByName(tt_videos).where(F.col("text").isNotNull()).distinct()


def rollup_from_video_rows(videos: DataFrame, accounts: DataFrame, min_videos: int = 3, min_views: int = 1000,
                           bucket_seconds: int = 60) -> DataFrame:
    """30-day rollup per account from videos given as rows rather than a snapshot array.

    ``accounts`` has client_key, fetched_at and followers; ``videos`` has
    client_key, publish_ts, views, likes, comments and shares.  Accounts
    without window videos get zeros and false.

    Posting gaps are exact but never sort a whole account in one task: gaps
    are taken inside (account, time bucket) groups, each bucket is reduced to
    its first and last instant and its gap sums, and the gaps between
    consecutive non-empty buckets come from a window over those bucket
    summaries, whose count per account is bounded by the 30-day window
    divided by the bucket length, not by the number of videos.
    """
    from pyspark.sql import Window

    us = F.unix_micros("publish_ts")
    win = (
        videos.join(accounts.select("client_key", "fetched_at"), "client_key")
        .where((F.col("publish_ts") >= F.col("fetched_at") - F.expr("INTERVAL 30 DAYS"))
               & (F.col("publish_ts") <= F.col("fetched_at")))
        .withColumn("us", us)
        .withColumn("bucket", F.floor(F.col("us") / F.lit(bucket_seconds * 1_000_000)))
    )
    inner = Window.partitionBy("client_key", "bucket").orderBy("us")
    gaps = win.withColumn("gap", (F.col("us") - F.lag("us").over(inner)) / F.lit(MICROS_PER_DAY))
    buckets = gaps.groupBy("client_key", "bucket").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("views").alias("views"), F.sum("likes").alias("likes"),
        F.sum("comments").alias("comments"), F.sum("shares").alias("shares"),
        F.min("us").alias("first_us"), F.max("us").alias("last_us"),
        F.count("gap").alias("gap_n"), F.sum("gap").alias("gap_s1"), F.sum(F.col("gap") * F.col("gap")).alias("gap_s2"),
    )
    across = Window.partitionBy("client_key").orderBy("bucket")
    buckets = buckets.withColumn(
        "edge", (F.col("first_us") - F.lag("last_us").over(across)) / F.lit(MICROS_PER_DAY)
    )
    sums = buckets.groupBy("client_key").agg(
        F.sum("n").alias("videos_last_30d"),
        F.sum("views").cast("bigint").alias("views_30d"),
        F.sum("likes").cast("bigint").alias("likes_30d"),
        F.sum("comments").cast("bigint").alias("comments_30d"),
        F.sum("shares").cast("bigint").alias("shares_30d"),
        (F.sum("gap_n") + F.count("edge")).alias("n_gaps"),
        (F.coalesce(F.sum("gap_s1"), F.lit(0.0)) + F.coalesce(F.sum("edge"), F.lit(0.0))).alias("s1"),
        (F.coalesce(F.sum("gap_s2"), F.lit(0.0)) + F.coalesce(F.sum(F.col("edge") * F.col("edge")), F.lit(0.0)))
        .alias("s2"),
    )
    j = accounts.join(sums, "client_key", "left").fillna(
        {"videos_last_30d": 0, "views_30d": 0, "likes_30d": 0, "comments_30d": 0, "shares_30d": 0, "n_gaps": 0}
    )
    mean = F.col("s1") / F.col("n_gaps")
    std = F.sqrt(F.greatest(F.lit(0.0), F.col("s2") / F.col("n_gaps") - mean * mean))
    consistency = (
        F.when(F.col("n_gaps") < 2, F.lit(0.0)).when(mean == 0, F.lit(0.0))
        .otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), 1 - std / mean)))
    )
    engaged = F.col("likes_30d") + F.col("comments_30d") + F.col("shares_30d")
    return j.select(
        "client_key", F.col("videos_last_30d").cast("bigint").alias("videos_last_30d"), "views_30d", "likes_30d",
        ratio_or_zero(engaged, "views_30d").alias("er_30d"),
        ratio_or_zero("views_30d", "followers").alias("views_per_follower"),
        consistency.alias("consistency_score"),
        ((F.col("videos_last_30d") >= min_videos) & (F.col("views_30d") >= min_views)).alias("is_observable_30d"),
    )


def follower_growth(counts: DataFrame, days: int = 30) -> DataFrame:
    """Each known follower count beside the last one known ``days`` times 24 hours earlier, however old that is.

    ``counts`` has client_key, platform, fetched_at and followers; counts of 0 or less are unknown and left out. Time is
    cut into blocks of ``days``: the count sought lies at the same place of the block before, or else is the last of an
    older block. So no task sorts more than two blocks of one account, whatever the account's share of all rows.
    """
    span, account = days * 86_400_000_000, ["client_key", "platform"]
    at = F.unix_micros("fetched_at")
    known = counts.where(F.col("followers") > 0).withColumn("place", F.pmod(at, F.lit(span))).withColumn(
        "block", ((at - F.col("place")) / span).cast("bigint"))

    older = Window.partitionBy(*account).orderBy("block").rangeBetween(Window.unboundedPreceding, -2)
    blocks = known.groupBy(*account, "block").agg(F.max_by("followers", "place").alias("final"))
    blocks = blocks.select(*account, "block", F.last("final").over(older).alias("older"))

    earlier = known.select(*account, (F.col("block") + 1).alias("block"), "place", F.col("followers").alias("earlier"))
    so_far = Window.partitionBy(*account, "block").orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = known.unionByName(earlier, allowMissingColumns=True).withColumn("earlier", F.last("earlier", ignorenulls=True).over(so_far))
    lag = F.coalesce("earlier", "older")
    return both.where(F.col("followers").isNotNull()).join(blocks, [*account, "block"]).select(
        *account, "fetched_at", "followers", lag.alias("followers_lag30"), (F.col("followers") - lag).alias("followers_net_30d"))
