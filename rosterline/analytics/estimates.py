"""Approximate aggregates from fixed-size sketches, for when an exact result is not worth a full shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterline.functions.time import month_start
from rosterline.operators.skew import parallelism
from rosterline.operators.staging import is_usable
from rosterline.schemas import INGESTION_TIME, EMPLOYEE_ID

# Sketches of 2^14 hashes are exact below that many ids and have a standard error of 0.8% above.
_SKETCH_SIZE_LOG2 = 14


def salary_quantiles(
    current: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate salary percentiles of active employees per department, accurate in rank to within ``rank_error``."""
    quantiles = F.percentile_approx(
        "salary", [percentile / 100 for percentile in percentiles], int(1 / rank_error)
    )
    return (
        current.where(F.col("is_active") & F.col("salary").isNotNull())
        .groupBy("department")
        .agg(F.count("*").alias("employees"), quantiles.alias("quantiles"))
        .select(
            "department",
            "employees",
            *(F.col("quantiles")[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
        )
    )


def approx_distinct_employees_per_month(raw: DataFrame) -> DataFrame:
    """Estimate distinct employees per ingestion month and cumulatively through that month.

    A theta sketch keeps the smallest hashes of the ids, so unlike a HyperLogLog sketch with a running
    estimator it is insensitive to row order and duplicates.
    """
    monthly_sketches = (
        raw.where(is_usable())
        .groupBy(month_start(INGESTION_TIME).alias("arrival_month"))
        .agg(
            F.count("*").alias("row_count"),
            F.theta_sketch_agg(EMPLOYEE_ID, _SKETCH_SIZE_LOG2).alias("sketch"),
        )
    )
    # The unpartitioned window holds only one sketch per calendar month.
    cumulative_sketch = F.theta_union_agg("sketch", _SKETCH_SIZE_LOG2).over(
        Window.orderBy("arrival_month")
    )
    return monthly_sketches.select(
        "arrival_month",
        "row_count",
        F.theta_sketch_estimate("sketch").alias("employees"),
        F.theta_sketch_estimate(cumulative_sketch).alias("employees_to_date"),
    )


def find_heavy_hitter_employees(raw: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return employees that account for at least ``min_share`` of the log's rows.

    A first frequent-items pass finds at most ``2 / min_share`` candidates with no false negatives.
    A second pass counts only those candidates, so the other ids are never shuffled.
    """
    ids = raw.select(EMPLOYEE_ID).dropna()
    # Per-task summaries are merged in one place, so cap the partition count to keep it from growing with the log.
    coalesced_ids = ids.coalesce(parallelism(raw.sparkSession))
    frequent_ids = coalesced_ids.stat.freqItems([EMPLOYEE_ID], min_share / 2).toDF(
        "ids"
    )
    candidates = frequent_ids.select(F.explode("ids").alias("candidate"))
    counts = (
        ids.join(
            F.broadcast(candidates), F.col(EMPLOYEE_ID) == F.col("candidate"), "left"
        )
        .groupBy(F.col("candidate").alias(EMPLOYEE_ID))
        .agg(F.count("*").alias("estimated_rows"))
    )
    # The unpartitioned window holds only the candidates, plus one row for all other ids.
    with_total = counts.withColumn(
        "total_rows", F.sum("estimated_rows").over(Window.partitionBy())
    )
    return with_total.where(
        F.col(EMPLOYEE_ID).isNotNull()
        & (F.col("estimated_rows") / F.col("total_rows") >= min_share)
    )
