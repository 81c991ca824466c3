"""Jobs that write: gold tables, the score table, the refresh cursor, extracts and reports.

Each job takes ``(spark, folder)`` for its inputs and keeps its tables under ``spark.checkpoint.dir``, the shared folder
of the cluster; pass ``store_root`` to keep them elsewhere and to let jobs share them.  Stored tables only grow: scores
and cursor are the last row of each client, or client and platform.  Every job can be run again, and a rerun without
news changes no table.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.normalize import utc_literal
from ledgerlens.operators import panel
from ledgerlens.plans import reports
from ledgerlens.plans.context import Inputs, client_scope, score_request_scope
from ledgerlens.plans.gold import TABLE_PLATFORM, gold_counts
from ledgerlens.plans.score import score_scope
from ledgerlens.plans.store import GoldStore, StagedTable, append, partition_date, read_log, side_by_side, upsert_gold
from ledgerlens.schemas import CURSOR_TABLE, GOLD_PARTITION, GOLD_TABLES, gold_column_names, gold_schema
from ledgerlens.session import materialize
from ledgerlens.sources import snapshots as snaps
from ledgerlens.sources.requests import latest_refresh_per_client, parse_platform_argument

UPSERT_SPLIT = dt.datetime(2025, 7, 1)
CURSOR_NOW = dt.datetime(2026, 1, 8)
SCORES = "client_key string, score bigint, requested_at timestamp, request_id bigint, turn bigint"
CURSOR_LOG = CURSOR_TABLE + ", turn bigint"


# --- snapshots to gold ----------------------------------------------------------------------


def live_accepted(inp: Inputs) -> DataFrame:
    """Live snapshots (client, platform) that their transform accepts."""
    live = snaps.resolve_live(snaps.snapshot_paths(inp.objects))
    return live.join(inp.gold.snapshots.where("accepted").select("object_id"), "object_id", "left_semi")


def transform_snapshots(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Bring the eight gold tables up to date and report the rows that each live accepted snapshot gives them.

    Rejected snapshots give no row and do not stop the others; ``GoldStore.snapshots`` keeps them with their reason.
    """
    inp = Inputs(spark, folder, store_root=store_root)
    ids = reduce(DataFrame.unionAll, [inp.gold.rows(t).select("object_id") for t in GOLD_TABLES])
    written = ids.groupBy("object_id").agg(F.count(F.lit(1)).alias("rows_written"))
    return live_accepted(inp).join(written, "object_id", "left").select(
        "client_key", "platform", "object_id", "generation", F.coalesce("rows_written", F.lit(0)).cast("bigint").alias("rows_written"))


def replay_snapshot_history(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Bring gold up to date with every accepted generation, the newest winning; rows per table, client and platform."""
    return gold_counts(Inputs(spark, folder, store_root=store_root).gold)


def gold_write(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the eight gold tables, typed and partitioned as declared, to a new folder; report rows and partitions.

    ``target`` must not exist yet. A table without rows is written empty.
    """
    inp = Inputs(spark, folder)
    gold, target = inp.gold, target or os.path.join(inp.work_folder, "gold")

    def write(table: str) -> DataFrame:
        column, path = GOLD_PARTITION[table], os.path.join(target, table)
        rows = gold[table].select(*gold_column_names(table)).withColumn(column, partition_date(table))
        append(rows, path, column, cluster=("client_key", "platform"))
        stored = read_log(spark, path, rows.schema)
        partitions = F.count_distinct(column) + F.coalesce(F.max(F.col(column).isNull().cast("int")), F.lit(0))
        return stored.agg(F.count(F.lit(1)).alias("rows"), partitions.alias("partitions")).select(F.lit(table).alias("gold_table"), "rows", "partitions")

    return reduce(DataFrame.unionAll, side_by_side(spark, write, GOLD_TABLES))


def _split_upsert(inp: Inputs, table: str) -> tuple[StagedTable, tuple[int, int]]:
    """A gold table of the snapshots before the split date, with the rows of the later ones merged in."""
    uploads = inp.gold.snapshots.where(F.col("platform") == TABLE_PLATFORM[table]).select("object_id", "uploaded_at")
    rows = inp.gold.rows(table).join(uploads, "object_id")
    early = F.col("uploaded_at") < utc_literal(UPSERT_SPLIT)
    return upsert_gold(table, rows.where(early).drop("uploaded_at"), rows.where(~early).drop("uploaded_at"), inp.work_folder)


def keyed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge newer store sales into the older gold table on its key and return the merged table."""
    staged, _ = _split_upsert(Inputs(spark, folder), "tn_sales_monthly")
    return staged.read().select(*gold_column_names("tn_sales_monthly"))


def gold_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed merge of newer transform rows into every older gold table; inserted, updated and total rows."""
    inp, rows = Inputs(spark, folder), []
    for table in GOLD_TABLES:
        staged, (inserted, updated) = _split_upsert(inp, table)
        rows.append((table, inserted, updated, staged.read().count()))
    return spark.createDataFrame(rows, "gold_table string, inserted bigint, updated bigint, total bigint")


def gold_extract(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the gold rows that each refresh request may read, and report them per request and table.

    A request reads its client's rows on its platforms, from the first month of its lookback on. Requests that agree in
    all three share one extract. ``target`` (a new folder) gets one table for each gold table, with ``extract`` and all
    columns of the rows.
    """
    inp = Inputs(spark, folder)
    target = target or os.path.join(inp.work_folder, "extracts")
    asked = inp.requests.where(F.col("entry") == "refresh").dropDuplicates(["request_id"]).select(
        "request_id", "client_key", F.sort_array(F.array_distinct(parse_platform_argument(F.col("platforms")))).alias("asked"),
        panel.lookback_bound(F.to_date("requested_at"), F.coalesce("months_back", F.lit(inp.cfg.months_back))).alias("bound"))
    asked = materialize(asked.withColumn("extract", F.md5(F.to_json(F.struct("client_key", "asked", "bound")))), inp.work_folder, "asked")
    wanted = asked.select("extract", "client_key", "asked", "bound").distinct()
    least = wanted.agg(F.min("bound")).first()[0]
    found = []
    for table in GOLD_TABLES:
        # Whole months and clients are left out before the newest row of each key is looked for.
        rows = inp.gold.newest(table, (F.col("part") >= F.lit(least)), wanted.select("client_key"))
        rows = rows.withColumn("date", partition_date(table)).join(wanted, "client_key").where(
            (F.col("date") >= F.col("bound")) & (F.col("asked").isNull() | F.array_contains("asked", F.col("platform"))))
        rows = materialize(rows.select("extract", "date", *gold_column_names(table)), target, table)
        found.append(rows.groupBy("extract").agg(F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
                     .withColumn("gold_table", F.lit(table)))
    return asked.join(reduce(DataFrame.unionByName, found), "extract").select("request_id", "client_key", "gold_table", "rows", "first_date", "last_date")


# --- scores and cursor ----------------------------------------------------------------------


def stored_scores(spark: SparkSession, root: str) -> DataFrame:
    """The score table: each client's last stored score, with the request it answers."""
    last = F.max_by(F.struct("score", "requested_at", "request_id"), "turn")
    return read_log(spark, os.path.join(root, "scores"), SCORES).groupBy("client_key").agg(last.alias("s")).select("client_key", "s.*")


def replace_scores(spark: SparkSession, root: str, scores: DataFrame) -> DataFrame:
    """Let the latest non-NULL of ``scores`` replace each client's stored score; return the score table."""
    latest = scores.where(F.col("score").isNotNull()).groupBy("client_key").agg(
        F.max_by(F.struct("score", "requested_at", "request_id"), F.struct("requested_at", "request_id")).alias("s"))
    known, path = stored_scores(spark, root), os.path.join(root, "scores")
    new = latest.select("client_key", "s.*").join(known, known.columns, "left_anti")
    if not new.isEmpty():
        turn = read_log(spark, path, SCORES).agg(F.coalesce(F.max("turn"), F.lit(0)) + 1).first()[0]
        append(new.withColumn("turn", F.lit(turn).cast("bigint")), path)
    return stored_scores(spark, root).select("client_key", "score")


def _request_scores(inp: Inputs) -> DataFrame:
    scope = score_request_scope(inp.requests, inp.cfg)
    scored = score_scope(inp, scope).select("scope_id", "score", "error")
    return materialize(
        scope.select("scope_id", "request_id", "client_key", "requested_at").join(scored, "scope_id"),
        inp.work_folder, "request_scores",
    )


def score_clients(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Score every score request and replace each client's stored score; failures are reported, not raised."""
    inp = Inputs(spark, folder, store_root=store_root)
    scores = _request_scores(inp)
    replace_scores(spark, inp.job_root("score_clients"), scores)
    return scores.select("request_id", "client_key", "score", "error")


def score_replace(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """The score table after all score requests: one row per client, replaced by its latest scored request."""
    inp = Inputs(spark, folder, store_root=store_root)
    return replace_scores(spark, inp.job_root("score_replace"), _request_scores(inp))


def score_breakdown(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write, per score request, the base, social parts, overlays, flags, final score and error as a new table."""
    inp = Inputs(spark, folder)
    return materialize(reports.breakdown(inp), target or inp.work_folder, "score_breakdown")


def current_cursor(inp: Inputs, root: str) -> tuple[DataFrame, int]:
    """The cursor table with all moves stored under ``root``, and the number of the last one."""
    moves = read_log(inp.spark, os.path.join(root, "cursor"), CURSOR_LOG)
    pair = ["client_key", "platform"]
    last = moves.groupBy(*pair).agg(F.max_by(F.struct("last_generation", "last_updated"), "turn").alias("c")).select(*pair, "c.*")
    kept = inp.cursor.join(last, pair, "left_anti").select(*pair, "last_generation", "last_updated")
    return kept.unionByName(last), moves.agg(F.coalesce(F.max("turn"), F.lit(0))).first()[0]


def _advance(root: str, processed: DataFrame, now: dt.datetime, turn: int) -> None:
    """Move the cursor of every processed snapshot's client and platform to its generation."""
    append(processed.select("client_key", "platform", F.col("generation").cast("string").alias("last_generation"),
                            utc_literal(now).alias("last_updated"), F.lit(turn).cast("bigint").alias("turn")), os.path.join(root, "cursor"))


def cursor_advance(spark: SparkSession, folder: str, store_root: str | None = None,
                   now: dt.datetime = CURSOR_NOW) -> DataFrame:
    """Take in every changed, accepted live snapshot, then move its cursor; return the cursor table.

    Gold is written first, then the default score of each client concerned, and the cursor last.
    """
    inp = Inputs(spark, folder, store_root=store_root)
    root = inp.job_root("cursor_advance")
    cursor, turn = current_cursor(inp, root)
    changed = materialize(snaps.changed_snapshots(live_accepted(inp), cursor), inp.work_folder, "changed")
    if not changed.isEmpty():
        scope = client_scope(changed.select("client_key").distinct(), inp.cfg)
        scored = score_scope(inp, scope).select("client_key", "score", utc_literal(now).alias("requested_at"), F.lit(0).cast("bigint").alias("request_id"))
        replace_scores(spark, root, scored)
        _advance(root, changed, now, turn + 1)
    return current_cursor(inp, root)[0]


# --- incremental refresh --------------------------------------------------------------------


class _Refresh(Inputs):
    """The inputs of some clients, with gold as the refresh has built it from the snapshots in ``applied``.

    A later turn wins over an earlier one, whatever the generations.
    """

    def __init__(self, inp: Inputs, clients: DataFrame, applied: DataFrame):
        super().__init__(inp.spark, inp.folder, inp.clock, inp.cfg, inp.store_root)
        self.ga_daily = inp.ga_daily.join(clients, "client_key", "left_semi")
        self.gold = _RefreshGold(inp.gold, clients, applied)


class _RefreshGold(GoldStore):
    def __init__(self, store: GoldStore, clients: DataFrame, applied: DataFrame):
        super().__init__(store.spark, store.root, store.clock)
        self.clients, self.applied = clients, applied

    def __getitem__(self, table: str) -> DataFrame:
        return self.newest(table, clients=self.clients, turns=self.applied)


def taken_before(inp: Inputs) -> DataFrame:
    """The snapshots that gold rests on before the first refresh: accepted generations up to the input cursor, as turn 0."""
    bounds = inp.cursor.groupBy("client_key", "platform").agg(F.max(F.trim("last_generation").try_cast("bigint")).alias("bound"))
    before = inp.gold.snapshots.where("accepted").join(bounds, ["client_key", "platform"]).where(F.col("generation") <= F.col("bound"))
    return before.select("object_id", F.lit(0).cast("bigint").alias("turn"))


def incremental_refresh(spark: SparkSession, folder: str, store_root: str | None = None,
                        now: dt.datetime = CURSOR_NOW, use_overlays: bool = False) -> DataFrame:
    """For each client asking a refresh: take in changed live snapshots, rescore, and move the cursor last.

    Before the first run, a client's gold rests on the accepted generations up to its cursor in the input table. Each
    run adds the live snapshots that it processes, and scores only the clients concerned, with the request's lookback
    and averaging. The score is 0 when nothing was processed and NULL when scoring fails. A run without news writes
    nothing; one that stopped is repeated from the cursor. ``use_overlays`` blends the catalog and bureau overlays into
    the score, as ``score_with_overlays`` does; by default a refresh scores without them.
    """
    inp = Inputs(spark, folder, store_root=store_root)
    root = inp.job_root("incremental_refresh")
    applied_path = os.path.join(root, "applied_snapshots")
    cursor, turn = current_cursor(inp, root)
    reqs = latest_refresh_per_client(inp.requests).select(
        "client_key", "requested_at", "request_id", "months_back", "aggregate_last_n",
        parse_platform_argument(F.col("platforms")).alias("asked"),
    )
    todo = snaps.changed_snapshots(live_accepted(inp), cursor).join(reqs, "client_key").where(
        F.col("asked").isNull() | F.array_contains("asked", F.col("platform")))
    todo = materialize(todo.select("client_key", "platform", "object_id", "generation"), inp.work_folder, "todo")
    idle = F.array().cast("array<string>")
    if todo.isEmpty():
        return reqs.select("client_key", idle.alias("processed"), F.lit(0).cast("bigint").alias("score"))

    if turn == 0:
        append(taken_before(inp), applied_path)
    append(todo.select("object_id", F.lit(turn + 1).cast("bigint").alias("turn")), applied_path)
    applied = read_log(spark, applied_path, "object_id bigint, turn bigint").groupBy("object_id").agg(F.max("turn").alias("turn"))

    processed = todo.groupBy("client_key").agg(F.sort_array(F.collect_set("platform")).alias("processed"))
    months_back = F.coalesce("months_back", F.lit(inp.cfg.months_back))
    scope = client_scope(processed.select("client_key"), inp.cfg).drop("bound", "aggregate_last_n", "as_of").join(reqs, "client_key").select(
        "scope_id", "client_key", "ga_fallback_aov", "rrss_policy", "blend_policy", "followers_override", "engagement_override",
        panel.lookback_bound(F.to_date("requested_at"), months_back).alias("bound"),
        F.coalesce("aggregate_last_n", F.lit(inp.cfg.aggregate_last_n)).alias("aggregate_last_n"))
    scored = score_scope(_Refresh(inp, processed.select("client_key"), applied), scope, overlays=use_overlays).select("client_key", "score")
    scored = materialize(processed.join(scored, "client_key", "left"), inp.work_folder, "scored")
    replace_scores(spark, root, scored.join(reqs.select("client_key", "requested_at", "request_id"), "client_key"))
    _advance(root, todo, now, turn + 1)
    return reqs.select("client_key").join(scored, "client_key", "left").select(
        "client_key", F.coalesce("processed", idle).alias("processed"),
        F.when(F.col("processed").isNull(), F.lit(0).cast("bigint")).otherwise(F.col("score")).alias("score"))
