"""Synthetic change log generator for smoke tests and load tests.

Each employee has a hire event and seven raises. Some IDs also get a duplicate row, an event between two
others, a partial update, or a delete and a reactivation. Rows are derived deterministically from the ID.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.functions.time import moment
from rosterline.schemas import EMPLOYEE_ID, EMPLOYEES, EVENT_TIME, OPERATION

FIRST_ID = 1001

# Generated employees are assigned to these departments round-robin by ID.
DEPARTMENT_NAMES = [
    "Engineering",
    "Finance",
    "HR",
    "Legal",
    "Marketing",
    "Operations",
    "Platform",
    "Sales",
]


def _generate_hires(ids_df: DataFrame) -> DataFrame:
    employee_id = F.col(EMPLOYEE_ID)
    return ids_df.select(
        employee_id,
        F.concat(F.lit("Employee_"), employee_id, F.lit(" Name")).alias("full_name"),
        F.get(
            F.lit(DEPARTMENT_NAMES), (employee_id % len(DEPARTMENT_NAMES)).cast("int")
        ).alias("department"),
        (50_000 + employee_id * 7 % 50_000)
        .cast(EMPLOYEES.schema["salary"].dataType)
        .alias("salary"),
        (
            moment(datetime(2024, 1, 1)) + employee_id * F.lit(timedelta(seconds=37))
        ).alias(EVENT_TIME),
    )


def _build_event(
    event_time: Column, operation: str = "update", **overrides: Column
) -> Column:
    """Build an event struct from the hire record, applying the given column overrides."""
    values = {OPERATION: F.lit(operation), EVENT_TIME: event_time, **overrides}
    fields = [
        (
            values[field.name].cast(field.dataType).alias(field.name)
            if field.name in values
            else field.name
        )
        for field in EMPLOYEES.batch_schema
    ]
    return F.struct(*fields)


def _event_time_plus_days(days: int) -> Column:
    return F.col(EVENT_TIME) + F.lit(timedelta(days=days))


def _month_interval(months: int) -> Column:
    return F.make_ym_interval(months=F.lit(months))


def generate_ids(spark: SparkSession, num_employees: int) -> DataFrame:
    return spark.range(FIRST_ID, FIRST_ID + num_employees).toDF(EMPLOYEE_ID)


def generate_events(spark: SparkSession, num_employees: int = 1000) -> DataFrame:
    """Generate a batch with each employee's full event history, about 8.3 rows per employee."""
    hired_at = F.col(EVENT_TIME)
    salary = F.col("salary")
    unchanged = F.lit(None)
    raises = [
        _build_event(_event_time_plus_days(30 * step), salary=salary + 2000 * step)
        for step in range(1, 8)
    ]
    terminated_at = hired_at + _month_interval(10)
    events_by_divisor = {
        1: [_build_event(hired_at, "create"), *raises],
        10: raises[:1],
        15: [_build_event(_event_time_plus_days(15))],
        20: [
            _build_event(
                hired_at + _month_interval(8),
                full_name=unchanged,
                department=unchanged,
                salary=salary + 5000,
            )
        ],
        25: [
            _build_event(terminated_at, "delete"),
            _build_event(terminated_at + _month_interval(1)),
        ],
    }
    event_exprs = [
        F.when(F.col(EMPLOYEE_ID) % divisor == 0, event)
        for divisor, events in events_by_divisor.items()
        for event in events
    ]
    df = _generate_hires(generate_ids(spark, num_employees)).select(
        F.explode(F.array(*event_exprs)).alias("event")
    )
    return df.where(F.col("event").isNotNull()).select("event.*")


def generate_late_events(ids_df: DataFrame) -> DataFrame:
    """Generate a late-arriving update with a distinctive salary for each synthetic employee in ``ids_df``.

    Each event is dated between the hire and the first raise. When appended after a run, the batch must
    split each employee's first period in two and leave all other periods unchanged.
    """
    event = _build_event(
        _event_time_plus_days(15), salary=99_000 + F.col(EMPLOYEE_ID) % 1000
    )
    return _generate_hires(ids_df).select(event.alias("event")).select("event.*")
