"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.llm.workspace import Workspace, broadcast_if_small


def connected_components(pairs: DataFrame, workspace: Workspace) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest reachable node id. Component roots are omitted.

    The number of iterations is logarithmic in the component size. Each one is a per-node minimum and
    a join, so a node's adjacency list is never collected in one place.

    Args:
        pairs: two columns of non-null node ids. Direction is ignored and duplicates are allowed.
        workspace: stores the intermediate and final results.
    """
    edges = pairs.select(
        F.greatest(*pairs.columns).alias("high"), F.least(*pairs.columns).alias("low")
    )
    steps = cycle((_large_star, _small_star))
    while True:
        edges = workspace.keep(edges.where("high != low").distinct())
        adjacency = edges.selectExpr(
            "stack(2, high, low, low, high) AS (node, neighbour)"
        )
        nodes = adjacency.groupBy("node").agg(
            F.min("neighbour").alias("component"), F.count("*").alias("degree")
        )
        nodes, metrics = workspace.keep_measured(
            nodes.where("component < node"), unsettled=F.count_if(F.col("degree") > 1)
        )
        if not metrics.unsettled:
            return nodes.drop("degree")
        edges = next(steps)(edges, broadcast_if_small(nodes))


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(nodes, F.col("low") == F.col("node"), "left")
    return joined.select("high", F.coalesce("component", "low").alias("low"))


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = edges.join(nodes, F.col("high") == F.col("node"))
    return joined.selectExpr(
        "IF(low = component, high, low) AS high", "component AS low"
    )
