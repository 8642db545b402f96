"""Per-employee changes over time.

Functions accept a stored history, or a timeline that is still sorted from the history build.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.functions.time import DAY, elapsed
from rosterline.operators.history import to_entity_timeline, valid_at
from rosterline.operators.timeline import (
    Timeline,
    following,
    overall_max,
    previous,
    running_sum,
)
from rosterline.schemas import EMPLOYEE_ID, EMPLOYEES


def attribute_changes(history: DataFrame | Timeline) -> DataFrame:
    """Return one row per period and changed attribute, with the old and new values as strings."""
    tracked_columns = [*EMPLOYEES.attributes, "is_active"]
    comparisons = [
        F.struct(
            F.lit(name).alias("attribute"),
            F.col("before")[name].cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in tracked_columns
    ]
    return (
        to_entity_timeline(history)
        .scan(before=previous(F.struct(*tracked_columns)))
        .rows.where(~F.struct(*tracked_columns).eqNullSafe(F.col("before")))
        .select(
            EMPLOYEE_ID,
            F.col("valid_from").alias("changed_at"),
            F.inline(F.array(*comparisons)),
        )
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def raises_and_cuts(history: DataFrame | Timeline) -> DataFrame:
    """Return each change between non-null salaries, with its size and the days the previous salary was in effect."""
    salary = F.col("salary")
    previous_salary = F.col("previous_salary")
    changes = (
        to_entity_timeline(history)
        .where(salary.isNotNull())
        .scan(previous_salary=previous(salary))
        .where(~salary.eqNullSafe(previous_salary))
        .scan(since=previous("valid_from"))
        .where(previous_salary.isNotNull())
    )
    return changes.rows.select(
        EMPLOYEE_ID,
        F.col("valid_from").alias("changed_at"),
        "department",
        previous_salary,
        salary,
        (salary - previous_salary).alias("change_amount"),
        F.try_divide(
            (salary - previous_salary).cast("double"), previous_salary.cast("double")
        ).alias("change_ratio"),
        elapsed("since", "valid_from", DAY).alias("days_unchanged"),
    )


def spells_of_employment(history: DataFrame | Timeline) -> DataFrame:
    """Merge consecutive active periods into employment spells, each with the gap in days since the previous one."""
    is_active = F.col("is_active").eqNullSafe(True)
    # Keep only periods where the active status changes, so spell starts and ends alternate.
    spell_starts = (
        to_entity_timeline(history)
        .scan(
            was_active=previous(is_active),
            left_from=previous("department"),
            final_department=overall_max(
                F.when(F.col("valid_to").isNull(), F.col("department"))
            ),
        )
        .where(is_active != F.col("was_active").eqNullSafe(True))
        .scan(
            end=following(F.struct("valid_from", "left_from")),
            away_since=previous("valid_from"),
            spell_no=running_sum(is_active.cast("long")),
        )
        .where(is_active)
    )
    last_department = F.when(
        F.col("end").isNull(), F.col("final_department")
    ).otherwise(F.col("end.left_from"))
    return spell_starts.rows.select(
        EMPLOYEE_ID,
        "spell_no",
        F.col("valid_from").alias("started_at"),
        F.col("end.valid_from").alias("ended_at"),
        F.col("department").alias("first_department"),
        last_department.alias("last_department"),
        elapsed("away_since", "valid_from", DAY).alias("days_away"),
    )


def diff_workforce(
    history: DataFrame, old_time: datetime, new_time: datetime
) -> DataFrame:
    """Return joiners, leavers and attribute changes between two snapshots, ignoring intermediate changes."""
    state = F.struct(*EMPLOYEES.attributes)
    old = F.col("old")
    new = F.col("new")
    snapshots = (
        history.where(F.col("is_active") & (valid_at(old_time) | valid_at(new_time)))
        .groupBy(EMPLOYEE_ID)
        .agg(
            F.max(F.when(valid_at(old_time), state)).alias("old"),
            F.max(F.when(valid_at(new_time), state)).alias("new"),
        )
    )
    return snapshots.where(~old.eqNullSafe(new)).select(
        EMPLOYEE_ID,
        F.when(old.isNull(), "joined")
        .when(new.isNull(), "left")
        .otherwise("changed")
        .alias("change_type"),
        *(
            F.col(side)[name].alias(f"{side}_{name}")
            for name in EMPLOYEES.attributes
            for side in ("old", "new")
        ),
    )
