"""Connected components of undirected graphs, and communities of mentions.

Uses the alternating large-star / small-star edge rewriting of Kiveris et
al., "Connected Components in MapReduce and Beyond" (SoCC 2014). Each step
is a group-by (minimum neighbour) and a join, so a node with a huge degree is
handled by partial aggregation rather than one task holding its whole
neighbourhood. The loop stops when a round leaves the edge set unchanged
(compared by size and two hash sums); lineage is cut with ``checkpoint()``
every round. The label of a component is its smallest node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatframes.session import checkpoint_root


def _both_ways(edges: DataFrame, within: list[str]) -> DataFrame:
    rev = edges.select(*within, F.col("v").alias("u"), F.col("u").alias("v"))
    return edges.unionByName(rev).filter(F.col("u") != F.col("v")).distinct()


def _min_neighbour(edges: DataFrame, within: list[str]) -> DataFrame:
    return edges.groupBy(*within, "u").agg(F.min("v").alias("m")).select(
        *within, "u", F.least("u", "m").alias("m"))


def _large_star(edges: DataFrame, within: list[str]) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node of u's star."""
    m = _min_neighbour(edges, within)
    out = (edges.filter(F.col("v") > F.col("u")).join(m, [*within, "u"])
           .select(*within, F.col("v").alias("u"), F.col("m").alias("v")))
    return _both_ways(out, within)


def _small_star(edges: DataFrame, within: list[str]) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    smaller = edges.filter(F.col("v") < F.col("u"))
    m = _min_neighbour(smaller, within)
    moved = (smaller.join(m, [*within, "u"])
             .select(*within, F.col("v").alias("u"), F.col("m").alias("v")))
    centre = m.select(*within, "u", F.col("m").alias("v"))
    return _both_ways(moved.unionByName(centre), within)


def _signature(edges: DataFrame) -> tuple:
    """Size and order-free hash sum of a distinct edge set: equal sets give
    equal signatures, and a changed set changes it except with negligible
    probability.  One small aggregation instead of two set differences."""
    h = F.xxhash64(*edges.columns)
    row = edges.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(h.cast("decimal(38,0)")).alias("s"),
                    F.sum(F.xxhash64(h).cast("decimal(38,0)")).alias("t")).first()
    return (row["n"], row["s"], row["t"])


def connected_components(edges: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Label each node of an undirected graph with its component's smallest node.

    ``edges`` has columns u and v of one orderable type, and those named in
    ``within``, whose values separate independent graphs. Returns ``within``,
    node and component. Each round shortens all paths, so the number of rounds
    grows with the logarithm of the longest one.
    """
    within = list(within)
    checkpoint_root(edges.sparkSession)
    current = _both_ways(edges.select(*within, "u", "v"), within).checkpoint()
    before, after = None, _signature(current)
    while after != before:
        current = _small_star(_large_star(current, within), within).checkpoint()
        before, after = after, _signature(current)
    return _min_neighbour(current, within).select(
        *within, F.col("u").alias("node"), F.col("m").alias("component"))


def mention_graph_components(edges: DataFrame) -> DataFrame:
    """Communities of the mention graph; self-mentions are ignored.

    ``edges`` is the mention_edges table (workspace, author, mentioned, ...).
    Returns (workspace, user_id, component, component_size).
    """
    pairs = edges.filter(F.col("author") != F.col("mentioned")).select(
        "workspace", F.col("author").alias("u"), F.col("mentioned").alias("v"))
    labels = connected_components(pairs, ("workspace",)).withColumnRenamed("node", "user_id")
    sizes = labels.groupBy("workspace", "component").agg(
        F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, ["workspace", "component"]).select(
        "workspace", "user_id", "component", "component_size")
