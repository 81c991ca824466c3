"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import written


def connected_components(edges: DataFrame, folder: str, most_rounds: int | None = None) -> DataFrame:
    """``node`` and ``component``, the least node of its component, for the nodes of ``edges`` (a, b: bigint).

    Each round every node takes the least label among itself and its neighbours, and then its label's label, so long
    chains halve. Rounds are written to the shared ``folder``. With ``most_rounds`` large components may stay in parts.
    """
    both = edges.select("a", "b").unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = written(both, folder, "edges")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), folder, "labels-0")
    turn = 0
    while True:
        turn += 1
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        taken = labels.join(near, F.col("node") == F.col("a")).select("node", "component", F.least("component", "near").alias("taken"))
        above = labels.select(F.col("node").alias("above"), F.col("component").alias("top"))
        moved = taken.join(above, F.col("taken") == F.col("above")).select(
            "node", F.least("taken", "top").alias("component"), (F.least("taken", "top") != F.col("component")).alias("changed"))
        moved = written(moved, folder, f"labels-{turn}")
        labels = moved.select("node", "component")
        if turn == most_rounds or moved.filter("changed").isEmpty():
            return labels
