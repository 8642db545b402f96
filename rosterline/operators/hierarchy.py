"""Traversal of parent-child hierarchies of any depth, including those with cycles.

Both operators use pointer jumping: each iteration doubles the pointer distance, so a chain of fifty edges takes
about seven iterations. Every iteration keeps one row per node and never builds ancestor or descendant lists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.operators.skew import skew_join
from rosterline.sources.scratch import Scratch


def find_roots(edges: DataFrame, key: str, parent: str) -> DataFrame:
    """Find each node's root (the first id on its path that has no parent) and its depth below that root.

    Args:
        edges: one row per node. A parent may be null, or an id without a row of its own.

    Returns:
        ``key``, ``parent``, ``top_id``, ``depth`` and ``in_ring``. A node in or below a cycle never
        reaches a root, so its ``top_id`` and ``depth`` are null.
    """
    scratch = Scratch(edges.sparkSession)
    done = F.col("done")
    state = edges.select(
        key,
        parent,
        F.coalesce(parent, key).alias("reached"),
        F.col(parent).isNotNull().cast("long").alias("depth"),
        F.col(parent).isNull().alias("done"),
    )
    prev_unresolved_count = None
    while True:
        state, metrics = scratch.keep_measured(
            state, nodes=F.count("*"), climbing=F.count_if(~done)
        )
        scratch.release_all_but(state)
        # Each iteration resolves at least the pending node closest to a root, so no progress means only cycles remain.
        if metrics["climbing"] in (0, prev_unresolved_count):
            break
        prev_unresolved_count = metrics["climbing"]
        ancestors = state.select(
            F.col(key).alias("reached"),
            F.struct("reached", "depth", "done").alias("ahead"),
        )
        advanced = skew_join(
            state.where(~done), ancestors, "reached", "left", metrics["nodes"]
        ).select(
            key,
            parent,
            F.coalesce("ahead.reached", "reached").alias("reached"),
            (F.col("depth") + F.coalesce("ahead.depth", F.lit(0))).alias("depth"),
            F.coalesce("ahead.done", F.lit(True)).alias("done"),
        )
        state = state.where(done).unionByName(advanced)
    return state.select(
        key,
        parent,
        F.when(done, F.col("reached")).alias("top_id"),
        F.when(done, F.col("depth")).cast("int").alias("depth"),
        (~done).alias("in_ring"),
    )


def sum_descendants(
    nodes: DataFrame, key: str, parent: str, measures: Sequence[str]
) -> DataFrame:
    """Sum the measures over each node's descendants, excluding the node itself.

    Ids that occur only as parents get a row too. Each member of a cycle is counted once.
    """
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in measures]
    parent_ids = nodes.select(F.col(parent).alias(key)).dropna()
    nodes = nodes.select(key, parent, *measures).unionByName(
        parent_ids, allowMissingColumns=True
    )
    nodes = nodes.groupBy(key).agg(
        F.max(parent).alias("jump"), F.struct(*sums).alias("own")
    )
    state = _aggregate_by_pointer_jumping(nodes, key, measures)

    # Pointer jumping wraps around a cycle many times, which overcounts its members' totals. The correct total is
    # the sum over all nodes in and below the cycle, each of which now points at a cycle member.
    cycle_nodes = state.where("in_ring")
    member_totals = (
        state.select("jump", "own.*")
        .dropna(subset="jump")
        .groupBy(F.col("jump").alias(key))
        .agg(*sums)
    )
    cycle_totals = (
        cycle_nodes.select(key, "lowest")
        .join(member_totals, key)
        .groupBy("lowest")
        .agg(F.struct(*sums).alias("total"))
    )
    cycle_nodes = skew_join(
        cycle_nodes.drop("total"), cycle_totals, "lowest", "inner", cycle_nodes.count()
    )

    descendant_sums = [
        (F.col("total")[name] - F.col("own")[name]).alias(name) for name in measures
    ]
    return (
        state.where(~F.col("in_ring"))
        .select(key, *descendant_sums)
        .unionByName(cycle_nodes.select(key, *descendant_sums))
    )


def _aggregate_by_pointer_jumping(
    nodes: DataFrame, key: str, measures: Sequence[str]
) -> DataFrame:
    """Run pointer jumping until all totals outside cycles are complete and every cycle is identified.

    After n iterations, ``jump`` is the ancestor 2^n levels up, ``total`` covers the node and its descendants fewer
    than 2^n levels down, and ``lowest`` is the minimum id on the upward path, which becomes the cycle's identifier.
    """
    scratch = Scratch(nodes.sparkSession)
    total_type = nodes.schema["own"].dataType
    state = nodes.withColumns({"total": F.col("own"), "lowest": F.col(key)})
    state, initial_metrics = scratch.keep_measured(state, nodes=F.count("*"))
    prev_candidate_count = None
    while True:
        contributions = (
            state.dropna(subset="jump")
            .groupBy(F.col("jump").alias(key))
            .agg(
                F.struct(
                    *(F.sum(F.col("total")[name]).alias(name) for name in measures)
                ).alias("gift")
            )
        )
        ancestors = state.select(
            F.col(key).alias("jump"), F.struct("jump", "lowest").alias("ahead")
        )
        updated_totals = [
            (
                F.col("total")[field.name]
                + F.coalesce(F.col("gift")[field.name], F.lit(0))
            )
            .cast(field.dataType)
            .alias(field.name)
            for field in total_type
        ]
        state = (
            skew_join(state, ancestors, "jump", "left", initial_metrics["nodes"])
            .join(contributions, key, "left")
            .select(
                key,
                "own",
                F.struct(*updated_totals).alias("total"),
                F.col("ahead.jump").alias("jump"),
                F.least("lowest", "ahead.lowest").alias("lowest"),
                (F.col("gift").isNotNull() & F.col("ahead.jump").isNotNull()).alias(
                    "in_ring"
                ),
                (F.col("ahead.lowest") < F.col("lowest")).alias("renamed"),
            )
        )
        state, metrics = scratch.keep_measured(
            state,
            pointers=F.count("jump"),
            suspects=F.count_if("in_ring"),
            renamed=F.count_if(F.col("in_ring") & F.col("renamed")),
        )
        scratch.release_all_but(state)
        # Cycle candidates need ever longer paths both up and down, so false positives shrink to zero as we iterate.
        if not metrics["pointers"] or (
            metrics["suspects"] == prev_candidate_count and not metrics["renamed"]
        ):
            return state
        prev_candidate_count = metrics["suspects"]
