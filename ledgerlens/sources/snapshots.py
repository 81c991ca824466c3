"""The landing bucket as a DataFrame: path parsing, live snapshots, change detection.

A snapshot lives at ``landing/<client_key>/<dir>/snapshot-latest.json``; every
upload is kept as a generation.  These operators work on the object listing
(path and generation) and only open the body to test it is a JSON object.
All per-client choices are aggregations (``max_by``) rather than windows, so
a client with a third of all objects still reduces map-side before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DIR_RANK, DIR_TO_PLATFORM, LANDING_ROOT, SNAPSHOT_FILE

END_MARK = "end of snapshot"
PATH_PATTERN = rf"^{LANDING_ROOT}/([^/]*)/([^/]*)/(.*)$"


def _platform_of(dir_col: Column) -> Column:
    expr = None
    for d, p in DIR_TO_PLATFORM.items():
        expr = (F.when(dir_col == d, F.lit(p)) if expr is None else expr.when(dir_col == d, F.lit(p)))
    return expr


def is_json_object(content: Column) -> Column:
    """True when the text is one JSON object and nothing else, whatever its size (duplicate keys allowed).

    The text is parsed as the first of two elements of an array. Text after the object breaks the array, adds elements
    to it, or closes it before the mark in the last element.
    """
    pair = F.from_json(F.concat(F.lit("["), content, F.lit(f',{{"{END_MARK}":"1"}}]')), f"array<struct<`{END_MARK}`: string>>",
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    complete = (F.size(pair) == 2) & F.get(pair, 1)[END_MARK].isNotNull()
    return F.coalesce(complete & content.rlike(r"^\s*[{]"), F.lit(False))


def scan_paths(objects: DataFrame) -> DataFrame:
    """Split every object path into client_key, dir and file_name and classify it.

    Adds ``client_key``, ``dir``, ``file_name`` (NULL unless the path is
    ``landing/<client>/<dir>/<rest>``), ``platform`` (logical platform of a
    known dir), ``dir_rank`` (alias precedence) and ``is_snapshot``.
    """
    matched = F.col("path").rlike(PATH_PATTERN)
    out = (
        objects.withColumn("client_key", F.when(matched, F.regexp_extract("path", PATH_PATTERN, 1)))
        .withColumn("dir", F.when(matched, F.regexp_extract("path", PATH_PATTERN, 2)))
        .withColumn("file_name", F.when(matched, F.regexp_extract("path", PATH_PATTERN, 3)))
    )
    known = F.col("dir").isin(*DIR_TO_PLATFORM)
    rank = F.coalesce(*[F.when(F.col("dir") == d, F.lit(r)) for d, r in DIR_RANK.items()], F.lit(0))
    return (
        out.withColumn("is_snapshot", F.coalesce((F.col("file_name") == SNAPSHOT_FILE) & known, F.lit(False)))
        .withColumn("platform", F.when(F.col("is_snapshot"), _platform_of(F.col("dir"))))
        .withColumn("dir_rank", rank)
    )


def snapshot_paths(objects: DataFrame, platforms: tuple[str, ...] | None = None) -> DataFrame:
    """Snapshot generations only, optionally of some logical platforms.

    The file-name test is also given as a plain ``endswith`` predicate so the
    Parquet scan receives it as a pushed filter.
    """
    dirs = [d for d, p in DIR_TO_PLATFORM.items() if platforms is None or p in platforms]
    pushed = None
    for d in dirs:
        cond = F.col("path").endswith(f"/{d}/{SNAPSHOT_FILE}")
        pushed = cond if pushed is None else (pushed | cond)
    out = scan_paths(objects.where(pushed)).where("is_snapshot")
    if platforms is not None:
        out = out.where(F.col("platform").isin(*platforms))
    return out


def snapshot_scan(objects: DataFrame) -> DataFrame:
    """One row per stored object: its path parts and whether the body is one JSON object."""
    return scan_paths(objects).select(
        "object_id", "client_key", "dir", "file_name", "generation", "is_snapshot",
        is_json_object(F.col("content")).alias("is_json_object"),
    )


def platform_route(objects: DataFrame) -> DataFrame:
    """Route of every object: its logical platform when it is a snapshot, else 'unrouted'."""
    return scan_paths(objects).select(
        "object_id", F.when(F.col("is_snapshot"), F.col("platform")).otherwise(F.lit("unrouted")).alias("route")
    )


def resolve_live(snapshots: DataFrame) -> DataFrame:
    """The live snapshot per client and logical platform.

    The first existing alias directory wins (``ig`` before ``instagram``),
    then the greatest generation at that path, whatever its content.
    ``snapshots`` holds snapshot generations (``snapshot_paths``).
    """
    best = F.max_by(
        F.struct("dir", "object_id", "generation"),
        F.struct((-F.col("dir_rank")).alias("r"), F.col("generation").alias("g")),
    )
    return (
        snapshots.groupBy("client_key", "platform")
        .agg(best.alias("live"))
        .select("client_key", "platform", "live.dir", "live.object_id", "live.generation")
    )


def detect_platforms(snapshots: DataFrame) -> DataFrame:
    """Per client, the sorted list of logical platforms having a snapshot."""
    return snapshots.groupBy("client_key").agg(F.sort_array(F.collect_set("platform")).alias("platforms"))


def changed_snapshots(live: DataFrame, cursor: DataFrame) -> DataFrame:
    """Live snapshots whose generation equals no cursor entry of their client and platform.

    Equality of the decimal text, not order: an older or a newer cursor both
    count as a change.  ``reason`` is 'no_cursor' when the pair has no cursor
    row at all, else 'differs'.
    """
    seen = (
        cursor.where(F.col("last_generation").isNotNull())
        .select("client_key", "platform", F.col("last_generation").alias("gen_text"))
        .distinct()
    )
    pairs = cursor.select("client_key", "platform").distinct().withColumn("has_cursor", F.lit(True))
    changed = live.withColumn("gen_text", F.col("generation").cast("string")).join(
        seen, ["client_key", "platform", "gen_text"], "left_anti"
    )
    return changed.join(pairs, ["client_key", "platform"], "left").select(
        "client_key", "platform", "object_id", "generation",
        F.when(F.col("has_cursor"), F.lit("differs")).otherwise(F.lit("no_cursor")).alias("reason"),
    )


# Result SQL (DuckDB, tables registered as views under their names) stating what the listing operators return.
_SNAPSHOT_CTE = r"""
WITH parts AS (
  SELECT object_id, generation, content,
         CASE WHEN regexp_matches(path, '^landing/[^/]*/[^/]*/') THEN regexp_extract(path, '^landing/([^/]*)/([^/]*)/(.*)$', 1) END AS client_key,
         CASE WHEN regexp_matches(path, '^landing/[^/]*/[^/]*/') THEN regexp_extract(path, '^landing/([^/]*)/([^/]*)/(.*)$', 2) END AS dir,
         CASE WHEN regexp_matches(path, '^landing/[^/]*/[^/]*/') THEN regexp_extract(path, '^landing/([^/]*)/([^/]*)/(.*)$', 3) END AS file_name
  FROM snapshot_objects
), scanned AS (
  SELECT *, coalesce(file_name = 'snapshot-latest.json'
                     AND dir IN ('tiendanube', 'ga', 'meta-ads', 'ig', 'instagram', 'bcra', 'merchant', 'tiktok'),
                     false) AS is_snapshot,
         CASE dir WHEN 'tiendanube' THEN 'tn' WHEN 'instagram' THEN 'ig' ELSE dir END AS logical,
         CASE dir WHEN 'instagram' THEN 1 ELSE 0 END AS dir_rank
  FROM parts
), live AS (
  SELECT client_key, logical AS platform, dir, object_id, generation FROM (
    SELECT *, row_number() OVER (PARTITION BY client_key, logical ORDER BY dir_rank, generation DESC) AS rn
    FROM scanned WHERE is_snapshot) WHERE rn = 1
)
"""

SNAPSHOT_SCAN_SQL = _SNAPSHOT_CTE + r"""
SELECT object_id, client_key, dir, file_name, generation, is_snapshot,
       coalesce(json_valid(content) AND regexp_matches(content, '^\s*[{]'), false) AS is_json_object
FROM scanned
"""

SNAPSHOT_RESOLVE_SQL = _SNAPSHOT_CTE + "SELECT * FROM live"

PLATFORM_DETECT_SQL = _SNAPSHOT_CTE + """
SELECT client_key, list(DISTINCT logical ORDER BY logical) AS platforms FROM scanned WHERE is_snapshot GROUP BY client_key
"""

PLATFORM_ROUTE_SQL = _SNAPSHOT_CTE + """
SELECT object_id, CASE WHEN is_snapshot THEN logical ELSE 'unrouted' END AS route FROM scanned
"""

CHANGED_SNAPSHOTS_SQL = _SNAPSHOT_CTE + """
SELECT l.client_key, l.platform, l.object_id, l.generation,
       CASE WHEN EXISTS (SELECT 1 FROM snapshot_cursor c WHERE c.client_key = l.client_key AND c.platform = l.platform)
            THEN 'differs' ELSE 'no_cursor' END AS reason
FROM live l
WHERE NOT EXISTS (SELECT 1 FROM snapshot_cursor c WHERE c.client_key = l.client_key AND c.platform = l.platform
                  AND c.last_generation = CAST(l.generation AS VARCHAR))
"""
