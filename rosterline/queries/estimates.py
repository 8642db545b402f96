"""Approximate aggregations computed from fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterline.analytics import estimates
from rosterline.queries import inputs


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th, 90th and 99th salary percentiles of active employees per department."""
    return estimates.salary_quantiles(inputs.current_state(spark, data_dir))


def approx_changed_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct employee counts per ingestion month and cumulatively, for sizing incremental runs."""
    return estimates.approx_distinct_employees_per_month(
        inputs.open_raw_log(spark, data_dir).read()
    )


def approx_hot_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy hitters: employee IDs that account for at least 0.1% of the rows in the log."""
    return estimates.find_heavy_hitter_employees(
        inputs.open_raw_log(spark, data_dir).read()
    )


HEAVY_HITTER_EMPLOYEES_SQL = """
SELECT employee_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM raw_employee_events WHERE employee_id IS NOT NULL GROUP BY employee_id
QUALIFY estimated_rows * 1000 >= total_rows
"""
