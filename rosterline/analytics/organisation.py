"""Reporting hierarchy queries over a current-state table with a ``manager_id`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.operators.hierarchy import sum_descendants, find_roots
from rosterline.schemas import EMPLOYEE_ID

MANAGER = "manager_id"


def resolve_reporting_chains(current: DataFrame) -> DataFrame:
    """Return each employee's top-level manager and depth, flagging reporting chains that lead into a cycle."""
    return find_roots(current, EMPLOYEE_ID, MANAGER)


def team_totals(current: DataFrame) -> DataFrame:
    """Sum active headcount and salaries under each manager at any depth, traversing inactive employees too."""
    is_active = F.col("is_active").eqNullSafe(True)
    employees = current.withColumns(
        {
            "team_size": is_active.cast("long"),
            "team_salary": F.when(is_active, F.col("salary")),
        }
    )
    active_reports = current.where(is_active & (F.col(MANAGER) != F.col(EMPLOYEE_ID)))
    direct_report_counts = active_reports.groupBy(MANAGER).agg(
        F.count("*").alias("direct_reports")
    )
    return (
        sum_descendants(employees, EMPLOYEE_ID, MANAGER, ["team_size", "team_salary"])
        .withColumnRenamed(EMPLOYEE_ID, MANAGER)
        .where(F.col("team_size") > 0)
        .join(direct_report_counts, MANAGER, "left")
        .select(
            MANAGER,
            F.zeroifnull("direct_reports").alias("direct_reports"),
            "team_size",
            F.col("team_salary").cast("decimal(22,2)"),
        )
    )
