"""Bitemporal lookups: an attribute's value as known at a given ingestion time and as known now.

A lookup returns the entity's latest event, up to the requested event time, whose version at that ingestion time was
non-null. Each version is visible to a range of the entity's lookups, ordered by ingestion time. A few nodes of a
segment tree over the lookups cover that range, and each lookup probes its ancestor nodes. Within a node this is a
plain as-of join, so the cost is O(n log n) in events plus lookups, with no event-by-lookup cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterline.operators.asof import asof_join
from rosterline.operators.staging import get_valid_events
from rosterline.operators.timeline import Timeline, overall_sum, running_sum
from rosterline.schemas import EMPLOYEES, ChangeLog
from rosterline.sources.scratch import Scratch

# Sentinel node id that holds the current versions. Segment tree nodes are numbered from 1 at the root.
_TODAY = 0


def with_original_and_current_values(
    lookups: DataFrame, raw: DataFrame, attribute: str, log: ChangeLog = EMPLOYEES
) -> DataFrame:
    """Add the attribute's value at each lookup's event time, as known at ingestion (``then``) and today (``now``).

    Args:
        lookups: distinct rows with non-null values in the log's key, event time and ingestion time columns.
    """
    scratch = Scratch(raw.sparkSession)
    node = F.col("node")
    with Scratch(raw.sparkSession) as temp_scratch:
        ranked = temp_scratch.keep(_rank_versions_and_lookups(lookups, raw, log))
        versions = scratch.keep(
            _versions_by_node(ranked.where("NOT asks"), attribute, log)
        )
        path = F.transform(
            _levels(),
            lambda level: _ancestor(F.col("leaves") + F.col("passed") - 1, level),
        )
        nodes = F.explode(F.array_append(path, F.lit(_TODAY).cast("long"))).alias(
            "node"
        )
        probes = scratch.keep(ranked.where("asks").select("question.*", nodes))
    return (
        asof_join(probes, versions, [log.key, "node"], log.time, log.time, into="found")
        .groupBy(*lookups.columns)
        .agg(
            F.max_by(
                "found.value", F.when(node != _TODAY, F.col("found")[log.time])
            ).alias("then"),
            F.max(F.when(node == _TODAY, F.col("found.value"))).alias("now"),
        )
    )


def _rank_versions_and_lookups(
    lookups: DataFrame, raw: DataFrame, log: ChangeLog
) -> DataFrame:
    """Union versions and lookups, adding a running lookup count (``passed``) and the tree's leaf count (``leaves``)."""
    common_cols = [log.key, log.arrival, log.time]
    versions = get_valid_events(raw, log).select(
        *common_cols, F.struct(*log.precedence).alias("version")
    )
    lookup_rows = lookups.select(
        *common_cols, F.struct(*lookups.columns).alias("question")
    )
    combined = versions.unionByName(lookup_rows, allowMissingColumns=True).withColumns(
        {
            "asks": F.col("question").isNotNull(),
            "turn": F.xxhash64(log.time, "version", "question"),
        }
    )
    lookup_flag = F.col("asks").cast("long")
    timeline = Timeline.of(combined, log.key, [log.arrival, "asks", "turn"])
    counted = timeline.scan(passed=running_sum(lookup_flag), n=overall_sum(lookup_flag))
    leaf_count = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.col("n") - 1))
    )
    return (
        counted.rows.where("n > 0")
        .withColumn("leaves", leaf_count)
        .drop(log.arrival, "turn", "n")
    )


def _versions_by_node(versions: DataFrame, attribute: str, log: ChangeLog) -> DataFrame:
    """Assign each version with a non-null ``value`` to the tree nodes covering the lookups it is visible to."""
    latest_versions = versions.groupBy(log.key, log.time, "leaves", "passed").agg(
        F.max("version")[attribute].alias("value")
    )
    superseded_at = F.lead("passed").over(
        Window.partitionBy(log.key, log.time).orderBy("passed")
    )
    start = F.col("leaves") + F.col("passed")
    end = F.col("leaves") + F.coalesce("replaced", "leaves")

    def get_boundary_nodes(level: Column) -> Column:
        low = _ancestor(start - 1, level) + 1
        high = _ancestor(end, level)
        return F.array(
            F.when((low < high) & (low % 2 == 1), low),
            F.when((low < high) & (high % 2 == 1), high - 1),
        )

    current_version_node = F.when(F.col("replaced").isNull(), _TODAY).cast("long")
    nodes = F.array_compact(
        F.array_append(
            F.flatten(F.transform(_levels(), get_boundary_nodes)), current_version_node
        )
    )
    non_null_versions = latest_versions.withColumn("replaced", superseded_at).dropna(
        subset="value"
    )
    return non_null_versions.select(
        log.key, log.time, "value", F.explode(nodes).alias("node")
    )


def _levels() -> Column:
    return F.sequence(F.lit(0), F.length(F.bin("leaves")) - 1)


def _ancestor(node: Column, level: Column) -> Column:
    return F.call_function("shiftright", node, level)
