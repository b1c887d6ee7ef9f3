"""Influence of people by who mentions them: weighted PageRank for many graphs at once.

With damping d, the scores solve s = (1 - d)/n + d (P s + D/n), where P hands each
node's score on along its edges and D is the score of nodes without any. They are
proportional to the solution of x = 1 + d P x, which has no term for D, so one join and one
aggregation make a round. Scores stay distributed; only the largest change is looked at.

If a round changes no x by more than e, every x is within the share e of its true
value: the error is the sum of all later changes, which is at most e (1 + dP + ...) 1 = e x.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatframes.session import checkpoint_root

DAMPING = 0.85
# Dividing by the sum at most doubles the error, which stays below 0.1 %.
TOLERANCE = 0.0004
ROUNDS_A_CHECK = 6


def mention_influence(edges: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """PageRank score per (workspace, user_id) of the mention graph; self-mentions are ignored.

    ``edges`` is the mention_edges table (workspace, author, mentioned, mentions).
    """
    checkpoint_root(edges.sparkSession)
    links = edges.filter(F.col("author") != F.col("mentioned")).select(
        "workspace", F.col("author").alias("node"), F.col("mentioned").alias("to"), F.col("mentions").alias("weight"))
    out = links.groupBy("workspace", "node").agg(F.sum("weight").alias("total"))
    links = links.join(out, ["workspace", "node"]).select(
        "workspace", "node", "to", (damping * F.col("weight") / F.col("total")).alias("share")).checkpoint()
    nodes = links.select("workspace", "node", F.lit(1).alias("speaks")).unionByName(
        links.select("workspace", F.col("to").alias("node"), F.lit(0).alias("speaks"))).groupBy(
        "workspace", "node").agg(F.max("speaks").alias("speaks")).checkpoint()
    # Start from the constant with the right sum, so that few rounds are needed.
    start = nodes.groupBy("workspace").agg(
        (F.count("*") / (F.count("*") - damping * F.sum("speaks"))).alias("x"))
    scores = nodes.join(start, "workspace").select("workspace", "node", "x")
    ones = nodes.select("workspace", "node", F.lit(1.0).alias("x"))
    change = None
    while change is None or change > tolerance:
        for _ in range(ROUNDS_A_CHECK):
            before = scores
            given = links.join(scores, ["workspace", "node"]).select(
                "workspace", F.col("to").alias("node"), (F.col("share") * F.col("x")).alias("x"))
            scores = ones.unionByName(given).groupBy("workspace", "node").agg(F.sum("x").alias("x"))
        scores = scores.join(before.withColumnRenamed("x", "last"), ["workspace", "node"]).checkpoint()
        change = scores.agg(F.max(F.abs(F.col("x") - F.col("last")))).first()[0] or 0.0
        scores = scores.drop("last")
    total = scores.groupBy("workspace").agg(F.sum("x").alias("total"))
    return scores.join(total, "workspace").select(
        "workspace", F.col("node").alias("user_id"), (F.col("x") / F.col("total")).alias("score"))
