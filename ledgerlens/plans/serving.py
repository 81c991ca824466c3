"""The request log served in order: refreshes take in new snapshots, score requests score what gold holds by then.

A client's gold changes only when a refresh takes in a changed snapshot, at most once for each platform. So a client has
few states, every request belongs to one of them, and one plan scores all requests, each at its client's state. What was
served is one stored table, from which gold at each state, the cursor and the client's score follow.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.plans.context import Inputs, score_request_scope
from ledgerlens.plans.gold import LINEAGE, newest_per_key
from ledgerlens.plans.history import PointInputs
from ledgerlens.plans.jobs import live_accepted, replace_scores, taken_before
from ledgerlens.plans.score import score_scope
from ledgerlens.plans.store import GoldStore, append, read_log
from ledgerlens.session import materialize
from ledgerlens.sources.requests import parse_platform_argument
from ledgerlens.sources.snapshots import changed_snapshots

SERVED = ("request_id bigint, client_key string, entry string, requested_at timestamp, state bigint, "
          "snapshots array<struct<platform: string, object_id: bigint, generation: bigint>>, score bigint")
# What a request may set for its own score; a refresh scores with the defaults.
SCORE_ONLY = ("ga_fallback_aov", "rrss_policy", "blend_policy", "followers_override", "engagement_override")


def taken_snapshots(served: DataFrame) -> DataFrame:
    """The snapshots that served refreshes took in, with the state each led to."""
    return served.select("client_key", "state", F.explode("snapshots").alias("s")).select("client_key", "state", "s.*")


def served_cursor(inp: Inputs, served: DataFrame) -> DataFrame:
    """The cursor after the served requests: client_key, platform and last_generation."""
    pair = ["client_key", "platform"]
    moved = taken_snapshots(served).groupBy(*pair).agg(F.max_by("generation", "state").cast("string").alias("last_generation"))
    return inp.cursor.join(moved, pair, "left_anti").select(*pair, "last_generation").unionByName(moved)


class GoldStates:
    """Gold tables at the given states of each client; ``client_key`` is the pair of client and state.

    ``taken`` (object_id, turn) says from which state on a snapshot counts; a later one wins, whatever the generations.
    """

    def __init__(self, gold: GoldStore, taken: DataFrame, states: DataFrame):
        self.gold, self.taken, self.states = gold, taken, states

    def __getitem__(self, table: str) -> DataFrame:
        rows = self.gold.rows(table).drop("part").join(self.taken, "object_id").join(self.states, "client_key")
        rows = rows.where(F.col("turn") <= F.col("state")).withColumn("client_key", F.struct("client_key", "state")).drop("state")
        return newest_per_key(rows, table, ("turn", *LINEAGE)).drop("turn")


def _at_states(inp: Inputs, requests: DataFrame, served: DataFrame) -> DataFrame:
    """Each request with the snapshots that it takes in and the state of its client after it."""
    requests = requests.withColumn("moment", F.struct("requested_at", "request_id"))
    asks = requests.where(F.col("entry") == "refresh").select("client_key", "moment", parse_platform_argument(F.col("platforms")).alias("asked"))
    changed = changed_snapshots(live_accepted(inp), served_cursor(inp, served)).drop("reason")
    # The first refresh that asks for a changed snapshot takes it in.
    asked = changed.join(asks, "client_key").where(F.col("asked").isNull() | F.array_contains("asked", F.col("platform")))
    first = asked.groupBy(*changed.columns).agg(F.min("moment").alias("moment"))
    taken = first.groupBy("client_key", "moment").agg(F.collect_list(F.struct("platform", "object_id", "generation")).alias("snapshots"))
    reached = served.groupBy("client_key").agg(F.max("state").alias("reached"))
    step = F.row_number().over(Window.partitionBy("client_key").orderBy("moment"))
    taken = taken.join(reached, "client_key", "left").withColumn("state", F.coalesce("reached", F.lit(0)) + step)
    steps = taken.groupBy("client_key").agg(F.collect_list(F.struct("moment", "state", "snapshots")).alias("steps"))
    so_far = F.filter("steps", lambda s: s["moment"] <= F.col("moment"))
    own = F.filter("steps", lambda s: s["moment"] == F.col("moment"))
    return requests.join(reached, "client_key", "left").join(steps, "client_key", "left").select(
        *[c for c in requests.columns if c != "moment"],
        F.coalesce(F.array_max(F.transform(so_far, lambda s: s["state"])), "reached", F.lit(0)).cast("bigint").alias("state"),
        F.coalesce(F.flatten(F.transform(own, lambda s: s["snapshots"])), F.array()).alias("snapshots"))


def _scores(inp: Inputs, requests: DataFrame, served: DataFrame) -> DataFrame:
    """request_id and score of every request that is scored, from gold at its client's state."""
    taken = taken_snapshots(served).unionByName(taken_snapshots(requests)).select("object_id", F.col("state").alias("turn"))
    scored = requests.where((F.col("entry") == "score") | (F.size("snapshots") > 0))
    states = materialize(scored.select("client_key", "state").distinct(), inp.work_folder, "states")
    asked = scored.withColumns({c: F.when(F.col("entry") == "score", F.col(c)) for c in SCORE_ONLY})
    asked = asked.withColumn("entry", F.lit("score")).withColumn("client_key", F.struct("client_key", "state"))
    at_states = PointInputs(inp, GoldStates(inp.gold, taken_before(inp).unionByName(taken), states), states, "state")
    return score_scope(at_states, score_request_scope(asked, inp.cfg)).select(F.col("scope_id").alias("request_id"), "score")


def serve_requests(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Serve every request not served before, in order of time within each client; return all served requests.

    A refresh takes in the changed, accepted live snapshots of its platforms and scores the client if there were any,
    else its score is 0. A score request changes neither gold nor cursor. ``score`` is NULL where scoring fails, which
    stops no other request. The client's stored score is that of its last request scored. The log of served requests
    is written once at the end, so a run that stopped is repeated as a whole, and one without news writes nothing.
    """
    inp = Inputs(spark, folder, store_root=store_root)
    root = inp.job_root("serve_requests")
    path = os.path.join(root, "served")
    served = read_log(spark, path, SERVED)
    asked = inp.requests.where(F.col("entry").isin("refresh", "score")).dropDuplicates(["request_id"])
    new = asked.join(served.select("request_id"), "request_id", "left_anti")
    if not new.isEmpty():
        new = materialize(_at_states(inp, new, served), inp.work_folder, "requests")
        idle = (F.col("entry") == "refresh") & (F.size("snapshots") == 0)
        result = new.join(_scores(inp, new, served), "request_id", "left").withColumn("score", F.when(idle, F.lit(0)).otherwise(F.col("score")))
        append(result.select("request_id", "client_key", "entry", "requested_at", "state", "snapshots", "score"), path)
        served = read_log(spark, path, SERVED)
    replace_scores(spark, root, served.where((F.col("entry") == "score") | (F.size("snapshots") > 0)))
    return served.select("request_id", "client_key", "entry", F.sort_array("snapshots.platform").alias("processed"), "score")
