"""Headcount and movements over time. Daily and monthly snapshots are taken at 23:59:59."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterline.functions.time import (
    DAY,
    MICROSECOND,
    Months,
    first_reporting_day,
    month_start,
)
from rosterline.operators.history import to_entity_timeline
from rosterline.operators.staging import get_valid_events
from rosterline.operators.timeline import Timeline, previous, running_sum
from rosterline.schemas import (
    INGESTION_TIME,
    EMPLOYEE_ID,
    EMPLOYEES,
    EVENT_TIME,
    OPERATION,
)

SALARY_TOTAL = "decimal(20,2)"


def _active_month_ranges(history: DataFrame, months: Months) -> DataFrame:
    """Return active periods with the range of months ``[first, stop)`` in which they are valid at month end."""
    return history.where("is_active").withColumns(
        {
            "first": months.first_closing("valid_from"),
            "stop": months.first_closing("valid_to"),
        }
    )


def _explode_months(month_ranges: DataFrame) -> DataFrame:
    """Explode each ``[first, stop)`` range into one row per ``month``."""
    first, stop = F.col("first"), F.col("stop")
    return month_ranges.where(first < stop).withColumn(
        "month", F.explode(F.sequence(first, stop - 1))
    )


def department_totals(current: DataFrame) -> DataFrame:
    """Compute current headcount and total annual salary per department."""
    salary_sum = (
        F.coalesce(F.sum("salary"), F.lit(0)).cast(SALARY_TOTAL).alias("salary_sum")
    )
    return (
        current.where("is_active")
        .groupBy("department")
        .agg(F.count("*").alias("headcount"), salary_sum)
    )


def staff_at_month_ends(history: DataFrame, months: Months) -> DataFrame:
    """Return one row per month and employee who was active at month end."""
    return _explode_months(_active_month_ranges(history, months)).select(
        months.last_day("month").alias("month_end"), EMPLOYEE_ID, *EMPLOYEES.attributes
    )


def headcount_per_day(history: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Compute headcount and total annual salary for each day and department with active employees.

    Each period emits a positive delta on its first day and a negative delta after its last. Only the deltas
    are aggregated, so the running totals have at most one row per department and day.
    """
    stop = F.lit(last_day + DAY)

    def build_delta(time_column: str, sign: int) -> Column:
        day = F.greatest(
            F.least(first_reporting_day(time_column), stop), F.lit(first_day)
        )
        return F.struct(day.alias("day"), F.lit(sign).alias("sign"))

    deltas = history.where("is_active").select(
        "department",
        "salary",
        F.inline(F.array(build_delta("valid_from", 1), build_delta("valid_to", -1))),
    )
    signed_salary = F.when(F.col("sign") > 0, F.col("salary")).otherwise(
        -F.col("salary")
    )
    changes = deltas.groupBy("department", "day").agg(
        F.sum("sign").alias("heads"), F.sum(signed_salary).alias("pay")
    )
    department_window = Window.partitionBy("department").orderBy("day")
    running_totals = changes.withColumns(
        {
            "headcount": F.sum("heads").over(department_window),
            "salary_sum": F.coalesce(
                F.sum("pay").over(department_window), F.lit(0)
            ).cast(SALARY_TOTAL),
            "last_day": F.date_sub(F.lead("day").over(department_window), 1),
        }
    )
    return running_totals.where(F.col("headcount") > 0).select(
        F.explode(F.sequence("day", "last_day")).alias("report_date"),
        "department",
        "headcount",
        "salary_sum",
    )


def restated_headcounts(raw: DataFrame, months: Months) -> DataFrame:
    """Compute each month-end headcount as known at midnight and as restated after all late-arriving events.

    A raw event applies from a given month onward, and the applicable event that ranks highest by event time
    and precedence determines the state. Both views are therefore running maxima over an employee's months,
    which avoids rebuilding the history for each month.
    """
    effective_month = months.first_closing(EVENT_TIME)
    reported_month = F.least(
        F.greatest(
            effective_month, months.number(F.col(INGESTION_TIME) - F.lit(MICROSECOND))
        ),
        F.lit(months.count),
    )
    # The aggregation leaves at most one row per employee and pair of months, regardless of event count.
    latest_events = (
        get_valid_events(raw)
        .groupBy(
            EMPLOYEE_ID, effective_month.alias("due"), reported_month.alias("seen")
        )
        .agg(F.max(F.struct(EVENT_TIME, *EMPLOYEES.precedence)).alias("row"))
        .withColumn("first", F.explode(F.array_distinct(F.array("due", "seen"))))
    )
    employee_window = Window.partitionBy(EMPLOYEE_ID).orderBy("first")

    def is_active_as_of(month_column: str) -> Column:
        latest_event = F.max(
            F.when(F.col("first") == F.col(month_column), F.col("row"))
        ).over(employee_window)
        return (latest_event[OPERATION] != EMPLOYEES.delete_operation).eqNullSafe(True)

    final = F.col("final")
    reported = F.col("reported")
    month_ranges = (
        latest_events.select(
            "first",
            F.lead("first", default=months.count).over(employee_window).alias("stop"),
            is_active_as_of("due").alias("final"),
            is_active_as_of("seen").alias("reported"),
        )
        .groupBy("first", "stop", final, reported)
        .agg(F.count("*").alias("employees"))
    )
    calendar = raw.sparkSession.range(months.count, numPartitions=1).select(
        F.col("id").cast("int").alias("month")
    )
    conditions = {
        "reported_headcount": reported,
        "final_headcount": final,
        "added": final & ~reported,
        "removed": reported & ~final,
    }
    return (
        _explode_months(month_ranges)
        .unionByName(calendar, allowMissingColumns=True)
        .groupBy(months.last_day("month").alias("month_end"))
        .agg(
            *(
                F.sum(F.when(cond, F.col("employees")).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            )
        )
    )


def movements_per_month(history: DataFrame | Timeline) -> DataFrame:
    """Count hires, rehires, leavers and transfers per month and department."""
    is_active = F.col("is_active").eqNullSafe(True)
    was_active = F.col("before.is_active").eqNullSafe(True)
    to_department = F.col("department")
    from_department = F.col("before.department")
    timeline = to_entity_timeline(history).scan(
        before=previous(F.struct("is_active", "department")),
        active_so_far=running_sum(is_active.cast("int")),
    )
    is_hire = is_active & ~was_active
    is_transfer = is_active & was_active & ~to_department.eqNullSafe(from_department)
    movement_kinds = {
        "hires": (is_hire & (F.col("active_so_far") == 1), to_department),
        "rehires": (is_hire & (F.col("active_so_far") > 1), to_department),
        "leavers": (was_active & ~is_active, from_department),
        "transfers_in": (is_transfer, to_department),
        "transfers_out": (is_transfer, from_department),
    }
    movements = [
        F.struct(F.when(condition, kind).alias("kind"), department.alias("department"))
        for kind, (condition, department) in movement_kinds.items()
    ]
    return (
        timeline.rows.where((is_active != was_active) | is_transfer)
        .select(
            month_start("valid_from").alias("month_start"),
            F.inline(F.array(*movements)),
        )
        .dropna(subset="kind")
        .groupBy("month_start", "department")
        .agg(
            *(F.count_if(F.col("kind") == kind).alias(kind) for kind in movement_kinds)
        )
    )


def transfer_flows(history: DataFrame | Timeline) -> DataFrame:
    """Aggregate transfer counts and salary changes by source and destination department."""
    timeline = to_entity_timeline(history).scan(
        before=previous(F.struct("is_active", "department", "salary"))
    )
    salary_change = F.coalesce(
        F.sum(F.col("salary") - F.col("before.salary")), F.lit(0)
    )
    department_changed = F.col("department") != F.col("before.department")
    flows = (
        timeline.rows.where(
            F.col("is_active") & F.col("before.is_active") & department_changed
        )
        .groupBy(
            F.col("before.department").alias("from_department"),
            F.col("department").alias("to_department"),
        )
        .agg(
            F.count("*").alias("transfers"),
            F.count_distinct(EMPLOYEE_ID).alias("employees"),
            salary_change.cast("decimal(21,2)").alias("salary_change_sum"),
        )
    )
    share = F.col("transfers") / F.sum("transfers").over(
        Window.partitionBy("from_department")
    )
    return flows.select(
        "from_department",
        "to_department",
        "transfers",
        "employees",
        share.alias("share"),
        "salary_change_sum",
    )


def cohort_retention(history: DataFrame, months: Months) -> DataFrame:
    """Compute the share of each monthly hire cohort that is active at each month end, starting with the hire month."""
    cohort, month = F.col("cohort"), F.col("month")
    # Periods do not overlap, so the aggregation leaves at most two rows per employee and month.
    month_ranges = (
        _active_month_ranges(history, months)
        .groupBy(EMPLOYEE_ID, "first", "stop")
        .agg(F.min("valid_from").alias("start"))
    )
    cohort_ranges = (
        month_ranges.withColumn(
            "hired", F.min("start").over(Window.partitionBy(EMPLOYEE_ID))
        )
        .groupBy(months.number("hired").alias("cohort"), "first", "stop")
        .agg(
            F.count("*").alias("employees"),
            F.count_if(F.col("start") == F.col("hired")).alias("hires"),
        )
        .where(cohort.between(0, months.count - 1))
    )
    active_count = F.when(
        (F.col("first") <= month) & (month < F.col("stop")), F.col("employees")
    ).otherwise(0)
    return (
        cohort_ranges.withColumn(
            "month", F.explode(F.sequence(cohort, F.lit(months.count - 1)))
        )
        .groupBy(
            months.first_day(cohort).alias("cohort_month"),
            (month - cohort).alias("months_after"),
        )
        .agg(F.sum("hires").alias("cohort_size"), F.sum(active_count).alias("retained"))
        .withColumn("retention", F.col("retained") / F.col("cohort_size"))
    )
