"""Payroll cost, salary rankings and salary statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterline.analytics.workforce import SALARY_TOTAL
from rosterline.functions.time import MICROSECOND, Months, elapsed, start_of_day
from rosterline.operators.timeline import Timeline, overall_sum, running_sum
from rosterline.schemas import EMPLOYEE_ID
from rosterline.sources.scratch import Scratch


def accrued_cost_per_month(history: DataFrame, months: Months) -> DataFrame:
    """Compute time-weighted average headcount and accrued salary cost per month and department.

    Time and pay are summed exactly and divided last, so splitting a period does not change the result.
    """
    first_month = F.greatest(months.number("valid_from"), F.lit(0))
    last_month = F.least(
        months.number(F.col("valid_to") - F.lit(MICROSECOND)), F.lit(months.count - 1)
    )
    start_time = start_of_day("month_start")
    end_time = start_of_day(F.add_months("month_start", 1))
    overlap = elapsed(
        F.greatest("valid_from", start_time), F.least("valid_to", end_time), MICROSECOND
    ).cast("decimal(13,0)")
    month_duration = elapsed(start_time, end_time, MICROSECOND)
    return (
        history.where(F.col("is_active") & (first_month <= last_month))
        .withColumn("month", F.explode(F.sequence(first_month, last_month)))
        .withColumn("month_start", months.first_day("month"))
        .withColumn("overlap", overlap)
        .groupBy("month_start", "department")
        .agg(
            F.sum("overlap").alias("time"),
            F.sum(F.col("overlap") * F.col("salary")).alias("paid_time"),
        )
        .select(
            "month_start",
            "department",
            (F.col("time").cast("double") / month_duration).alias("average_headcount"),
            (
                F.coalesce(F.col("paid_time").cast("double"), F.lit(0.0))
                / month_duration
                / 12
            ).alias("cost"),
        )
    )


def best_paid_by_department(current: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` highest-paid active employees per department, breaking ties by smallest id.

    Spark applies the limit before the shuffle too, so a large department does not end up in one task.
    """
    rank_window = Window.partitionBy("department").orderBy(
        F.desc("salary"), EMPLOYEE_ID
    )
    return (
        current.where(F.col("is_active") & F.col("salary").isNotNull())
        .select(
            "department",
            F.row_number().over(rank_window).alias("pay_rank"),
            EMPLOYEE_ID,
            "full_name",
            "salary",
        )
        .where(F.col("pay_rank") <= top_n)
    )


def salary_rollup(current: DataFrame, departments: DataFrame) -> DataFrame:
    """Compute headcount and salary statistics of active employees per department, per division and in total.

    Spark's exact median holds all salaries of a group in one task's memory. To avoid that, each group's
    salary histogram is scanned as a timeline and the median is derived from its cumulative counts.
    """
    group_columns = ["rollup_level", "division", "department"]
    salary = F.col("salary")
    employee_count = F.col("employees")
    level = F.when(F.grouping("division") == 1, "total").when(
        F.grouping("department") == 1, "division"
    )
    counts = (
        current.where("is_active")
        .groupBy("department", "salary")
        .agg(F.count("*").alias("employees"))
    )
    zero_total_row = current.sparkSession.range(1).select(
        F.lit("total").alias("rollup_level"), F.lit(0).alias("employees")
    )
    histograms = Scratch(current.sparkSession).keep(
        counts.join(departments, "department", "left")
        .groupingSets(
            [["salary", "division", "department"], ["salary", "division"], ["salary"]],
            "salary",
            "division",
            "department",
        )
        .agg(
            level.otherwise("department").alias("rollup_level"),
            F.sum(employee_count).alias("employees"),
        )
        .unionByName(zero_total_row, allowMissingColumns=True)
        .withColumn("group", F.to_json(F.struct(*group_columns)))
    )
    paid_count = F.when(salary.isNotNull(), employee_count)
    cumulative = Timeline.of(histograms, "group", ["salary"]).scan(
        up_to=running_sum(paid_count), paid=overall_sum(paid_count)
    )

    def min_salary_where(condition: Column) -> Column:
        return F.min(F.when(condition, salary))

    doubled_rank = F.col("up_to") * 2
    middle_sum = min_salary_where(doubled_rank >= F.col("paid")) + min_salary_where(
        doubled_rank > F.col("paid")
    )
    return cumulative.rows.groupBy(*group_columns).agg(
        F.sum(employee_count).alias("headcount"),
        F.sum(salary * employee_count).cast(SALARY_TOTAL).alias("salary_sum"),
        F.min(salary).alias("min_salary"),
        F.max(salary).alias("max_salary"),
        (middle_sum / 2).cast("double").alias("median_salary"),
    )
