"""Common employee lookups: current state, point-in-time state and salary history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rosterline.operators.asof import asof_join
from rosterline.operators.history import valid_at
from rosterline.operators.skew import KeySet, Slices, split_by_possible_match
from rosterline.operators.timeline import Timeline, previous
from rosterline.schemas import EMPLOYEE_ID, EMPLOYEES
from rosterline.sources.scratch import Scratch

Attributes = Sequence[str]


def active_staff(
    current: DataFrame, attributes: Attributes = EMPLOYEES.attributes
) -> DataFrame:
    """Return all currently active employees."""
    return current.where("is_active").select(EMPLOYEE_ID, *attributes)


def active_employee(
    current: DataFrame, employee_id: int, attributes: Attributes = EMPLOYEES.attributes
) -> DataFrame:
    """Return an employee's current attributes, or no rows if the employee is unknown or inactive."""
    return active_staff(current, attributes).where(F.col(EMPLOYEE_ID) == employee_id)


def highest_paid(
    current: DataFrame,
    places: int = 1,
    require_salary: bool = False,
    attributes: Attributes = EMPLOYEES.attributes,
) -> DataFrame:
    """Return the top ``places`` active employees by salary, breaking ties by smallest id.

    As in SQL warehouses that sort nulls highest, a null salary ranks first unless ``require_salary`` is set.
    """
    employees = active_staff(current, attributes)
    if require_salary:
        employees = employees.dropna(subset="salary")
    return employees.orderBy(F.desc_nulls_first("salary"), EMPLOYEE_ID).limit(places)


def active_staff_at(
    history: DataFrame, when: datetime, attributes: Attributes = EMPLOYEES.attributes
) -> DataFrame:
    """Return the active employees and their attributes as of ``when``."""
    return active_staff(history.where(valid_at(when)), attributes)


def state_at(
    history: DataFrame,
    employee_id: int,
    when: datetime,
    attributes: Attributes = EMPLOYEES.attributes,
) -> DataFrame:
    """Return an employee's attributes as of ``when``, regardless of active status."""
    return history.where((F.col(EMPLOYEE_ID) == employee_id) & valid_at(when)).select(
        EMPLOYEE_ID, *attributes
    )


def find_ids_by_name(current: DataFrame, names: DataFrame | str) -> DataFrame:
    """Return the ids of employees, active or not, whose current name exactly matches one of ``names``.

    Args:
        names: a single name, or a DataFrame with a ``full_name`` column.
    """
    if isinstance(names, str):
        return current.where(F.col("full_name") == names).select(EMPLOYEE_ID)
    # Equal names are only guaranteed to have equal hashes when both columns are plain StringType.
    if (
        current.schema["full_name"].dataType
        == names.schema["full_name"].dataType
        == StringType()
    ):
        _, current = split_by_possible_match(
            current, names, ["full_name"], names.count()
        )
    return current.join(names, "full_name", "left_semi").select(EMPLOYEE_ID)


def get_history_by_name(
    history: DataFrame, current: DataFrame, names: DataFrame | str
) -> DataFrame:
    """Return the full history of the employees matched by :func:`find_ids_by_name`."""
    scratch = Scratch(history.sparkSession)
    if not isinstance(names, str):
        # With both sides materialized, Spark can broadcast based on actual size or split partitions skewed by a name.
        names = scratch.keep(names.select("full_name").distinct())
    ids = scratch.keep(find_ids_by_name(current, names))
    scratch.release_all_but(ids)
    return KeySet(ids).matching(history)


def salary_history(
    periods: DataFrame,
    attributes: Attributes = EMPLOYEES.attributes,
    slices: Slices | None = None,
) -> DataFrame:
    """Return complete employee histories in chronological order, adding the previous period's salary to each row."""
    timeline = Timeline.of(periods, EMPLOYEE_ID, ["valid_from"], slices).scan(
        previous_salary=previous("salary")
    )
    columns = [EMPLOYEE_ID, *attributes, "valid_from", "valid_to", "previous_salary"]
    return timeline.rows.select(*columns).orderBy("valid_from", EMPLOYEE_ID)


def first_state(
    periods: DataFrame, attributes: Attributes = EMPLOYEES.attributes
) -> DataFrame:
    """Return the attributes from each employee's earliest period."""
    initial_state = F.min_by(F.struct(*attributes), "valid_from")
    return (
        periods.groupBy(EMPLOYEE_ID)
        .agg(initial_state.alias("first"))
        .select(EMPLOYEE_ID, "first.*")
    )


def lookup_periods_as_of(history: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the period at ``as_of`` for each request with an employee id, or the latest if ``as_of`` is null."""
    period_columns = [*EMPLOYEES.attributes, "is_active", "valid_from"]
    id_requests = requests.dropna(subset=EMPLOYEE_ID).select(
        "request_id", EMPLOYEE_ID, "as_of"
    )
    joined = asof_join(
        id_requests,
        history.select(EMPLOYEE_ID, *period_columns),
        [EMPLOYEE_ID],
        "as_of",
        "valid_from",
        into="period",
    )
    return joined.select(
        *id_requests.columns,
        F.col("period").isNotNull().alias("found"),
        *(f"period.{name}" for name in period_columns),
    )
