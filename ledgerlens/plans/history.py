"""Scores as they would have been at earlier instants, from what was known then.

Gold rows say which snapshot they come from, so a gold table can be read as it stood at any round: a row holds from the
first round after its upload until a newer snapshot replaces its key. Client and round together then take the place of
the client everywhere in the scoring plan, and one plan scores all rounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators import bureau, catalog, panel
from ledgerlens.plans.context import Inputs, client_scope
from ledgerlens.plans.gold import LINEAGE
from ledgerlens.plans.score import score_scope
from ledgerlens.schemas import GOLD_KEYS
from ledgerlens.session import materialize


def next_round(instant: str) -> Column:
    """The first of the month after an instant: the first round that knows of it."""
    return F.add_months(F.trunc(instant, "month"), 1)


class GoldHistory:
    """Gold tables at every round at which a client is scored; ``client_key`` is the pair of client and round."""

    def __init__(self, inp: Inputs, rounds: DataFrame):
        self.gold, self.rounds = inp.gold, rounds
        self.last = rounds.agg(F.max("as_of")).first()[0]

    def versions(self, table: str) -> DataFrame:
        """Every gold row that was ever the newest of its key at a round, with the rounds it held for.

        A key has one version for each round at most, so a window over one key stays small.
        """
        known = self.gold.snapshots.select("object_id", next_round("uploaded_at").alias("since"))
        rows = self.gold.rows(table).drop("part").join(known, "object_id")
        keys = list(GOLD_KEYS[table])
        values = [c for c in rows.columns if c not in (*keys, "since")]
        newest = F.max_by(F.struct(*values), F.struct(*LINEAGE)).alias("row")
        rows = rows.groupBy(*keys, "since").agg(newest)
        key = Window.partitionBy(*keys).orderBy("since")
        order = F.struct(*[F.col(f"row.{c}") for c in LINEAGE])
        # An upload of an older generation changes nothing: the greatest one so far holds.
        best = F.max_by("row", order).over(key.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        until = F.coalesce(F.add_months(F.lead("since").over(key), -1), F.lit(self.last))
        return rows.withColumn("until", until).withColumn("row", best).select(*keys, "row.*", "since", "until")

    def __getitem__(self, table: str) -> DataFrame:
        rounds = F.sequence("since", F.greatest("since", "until"), F.expr("INTERVAL 1 MONTH"))
        rows = self.versions(table).where(F.col("since") <= F.col("until")).withColumn("as_of", F.explode(rounds))
        scored = self.rounds.select("client_key", "as_of")
        return rows.join(scored, ["client_key", "as_of"], "left_semi").withColumn("client_key", F.struct("client_key", "as_of"))


class PointInputs(Inputs):
    """The inputs of clients at several points in time; ``client_key`` is the pair of client and point.

    ``points`` has client_key and the column ``point``; ``gold`` gives the gold tables at these points, and ``known``
    tells which months of the daily analytics a point knows.
    """

    def __init__(self, inp: Inputs, gold, points: DataFrame, point: str, known: Column | str = "true"):
        super().__init__(inp.spark, inp.folder, inp.clock, inp.cfg, inp.store_root)
        self.gold, self.daily, self.known = gold, inp.ga_daily, known
        self.points, self.pair = points.select("client_key", point), F.struct("client_key", point).alias("client_key")

    def _facts(self) -> panel.MonthlyFacts:
        def at_points(clients: DataFrame, *columns: str) -> DataFrame:
            return clients.join(self.points, "client_key").select(self.pair, *columns)

        months = panel.ga_daily_months(self.daily)
        values = [c for c in months.columns if c != "client_key"]
        return panel.MonthlyFacts.of(self.gold, at_points(months, *values).where(self.known), at_points(panel.daily_invalid_clients(self.daily)))


def score_history(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """The score of each client on the first of every month before which it had a new accepted snapshot.

    A round knows only snapshots uploaded and days of analytics before it; later uploads never change it. ``score`` is
    NULL where a client can't be scored.
    """
    inp = Inputs(spark, folder, store_root=store_root)
    news = inp.gold.snapshots.where("accepted").groupBy("client_key", next_round("uploaded_at").alias("as_of")).agg(F.count(F.lit(1)).alias("snapshots"))
    rounds = materialize(news, inp.work_folder, "rounds")
    if rounds.isEmpty():
        return rounds.select("as_of", "client_key", "snapshots", F.lit(None).cast("bigint").alias("score"))
    clients = rounds.select(F.struct("client_key", "as_of").alias("client_key"))
    scope = client_scope(clients, inp.cfg, as_of="client_key.as_of")
    at_rounds = PointInputs(inp, GoldHistory(inp, rounds), rounds, "as_of", F.col("month") < F.col("client_key.as_of"))
    scored = score_scope(at_rounds, scope).select("scope_id.client_key", "scope_id.as_of", "score")
    return rounds.join(scored, ["client_key", "as_of"], "left").select("as_of", "client_key", "snapshots", "score")


def score_backtest(spark: SparkSession, folder: str, horizon: int = 12, store_root: str | None = None) -> DataFrame:
    """Per band of 100 score points, how many scores were followed by new arrears within ``horizon`` months.

    A score counts once the client's registry history reaches the end of its window, which begins with its own month.
    """
    registry = Inputs(spark, folder, store_root=store_root).gold.accepted("bcra")
    arrears = bureau.new_arrears(bureau.lender_history(registry)).groupBy("client_key").agg(F.collect_set("month").alias("months"))
    outcomes = bureau.listed_until(registry).join(arrears, "client_key", "left")
    end = F.add_months("as_of", horizon - 1)
    scores = score_history(spark, folder, store_root).where(F.col("score").isNotNull())
    counted = scores.join(outcomes, "client_key").where(F.col("listed_until") >= end)
    turned = F.coalesce(F.exists("months", lambda month: month.between(F.col("as_of"), end)), F.lit(False))
    band = F.expr("(score - 1) div 100 * 100 + 1")
    return counted.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("observations"), F.count_if(turned).alias("turned_bad")).select(
        "*", (F.col("turned_bad") / F.col("observations")).alias("bad_share"))


def catalog_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the table of every catalog product's sales status over time, and return it."""
    inp = Inputs(spark, folder)
    docs = inp.gold.accepted("merchant")
    checks = materialize(catalog.checked_products(catalog.catalog_products(docs)), inp.work_folder, "checked_products")
    return materialize(catalog.catalog_history(checks, inp.gold.snapshots), target or inp.work_folder, "catalog_history")
