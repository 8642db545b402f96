"""Temporary SQL views over the stored tables. They hold no data: each run re-registers them, as can any session."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.analytics import lookups
from rosterline.operators.history import forward_fill, is_active
from rosterline.operators.skew import KeySet, Slices
from rosterline.plans.warehouse import Warehouse
from rosterline.schemas import INGESTION_TIME, EMPLOYEE_ID, STAGED_INGESTION_TIME

FORWARD_FILL = "forward_fill_events"

_NAMES_TABLE = "requested_names"


@dataclass(frozen=True)
class Questions:
    """The parameters of the business views.

    Attributes:
        employee_id: the employee to look up in ``active_employee_lookup`` and ``employee_state_at_time``.
        names: the names to look up in ``salary_history_by_name`` and ``first_state_by_name``: a single name, or
            a DataFrame with a ``full_name`` column.
        state_at: the as-of timestamp for ``employee_state_at_time``.
        active_at: the as-of timestamp for ``active_employees_as_of``.
    """

    employee_id: int
    names: DataFrame | str
    state_at: datetime
    active_at: datetime

    def store(self, warehouse: Warehouse) -> None:
        name = self.names if isinstance(self.names, str) else None
        if name is None:
            warehouse.table(_NAMES_TABLE).replace(
                self.names.select("full_name").dropna().distinct()
            )
        timestamps = {
            "state_at": self.state_at.isoformat(),
            "active_at": self.active_at.isoformat(),
        }
        warehouse.remember(
            questions={"employee_id": self.employee_id, "name": name, **timestamps}
        )

    @classmethod
    def stored(cls, warehouse: Warehouse) -> Questions | None:
        params = warehouse.settings().get("questions")
        if params is None:
            return None
        names = (
            warehouse.table(_NAMES_TABLE).read()
            if params["name"] is None
            else params["name"]
        )
        return cls(
            params["employee_id"],
            names,
            *map(datetime.fromisoformat, (params["state_at"], params["active_at"])),
        )


def register_forward_fill(
    warehouse: Warehouse, slices: Slices | None = None
) -> DataFrame:
    """Register and return a view of staging with its partial updates forward-filled."""
    forward_fill(
        warehouse.staging.read(), warehouse.log, slices
    ).createOrReplaceTempView(FORWARD_FILL)
    return warehouse.spark.table(FORWARD_FILL)


def register_views(warehouse: Warehouse) -> list[str]:
    """Register the table, forward-fill and business views in the session, and return their names.

    The business views require an employee feed with names and salaries; five of them also need stored parameters.
    """
    log = warehouse.log
    views = warehouse.read_models()
    slices = Slices.plan(views["staging"], log.key, [log.time])
    if log.key == EMPLOYEE_ID and {"full_name", "salary"} <= set(log.attributes):
        views |= _build_business_views(
            views["history"], views["current_state"], warehouse, slices
        )
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    register_forward_fill(warehouse, slices)
    return [*views, FORWARD_FILL]


def open_views(spark: SparkSession, target_location: str) -> list[str]:
    """Register all views of a target without refreshing it. Call again after another session runs the pipeline."""
    return register_views(Warehouse(spark, target_location))


def _build_business_views(
    history: DataFrame, current_state: DataFrame, warehouse: Warehouse, slices: Slices
) -> dict:
    attributes = warehouse.log.attributes
    params = Questions.stored(warehouse)
    views = {
        "active_employees": lookups.active_staff(current_state, attributes),
        "highest_paid_employee": lookups.highest_paid(
            current_state, attributes=attributes
        ),
    }
    if params is None:
        return views
    matched_history = KeySet(
        lookups.find_ids_by_name(current_state, params.names)
    ).matching(history)
    return views | {
        "active_employee_lookup": lookups.active_employee(
            current_state, params.employee_id, attributes
        ),
        "salary_history_by_name": lookups.salary_history(
            matched_history, attributes, slices
        ),
        "active_employees_as_of": lookups.active_staff_at(
            history, params.active_at, attributes
        ),
        "first_state_by_name": lookups.first_state(matched_history, attributes),
        "employee_state_at_time": lookups.state_at(
            history, params.employee_id, params.state_at, attributes
        ),
    }


def summarise_models(spark: SparkSession) -> DataFrame:
    """Return control totals for reconciling the four registered models with each other or with an earlier run."""
    event_cols = (is_active(), INGESTION_TIME)
    mart_cols = (F.col("is_active"), STAGED_INGESTION_TIME)
    models = {
        "staging": event_cols,
        "forward_filled": event_cols,
        "history": mart_cols,
        "current_state": mart_cols,
    }
    summaries = [
        spark.table(FORWARD_FILL if name == "forward_filled" else name).agg(
            F.lit(name).alias("model"),
            F.count("*").alias("row_count"),
            F.count_distinct(EMPLOYEE_ID).alias("employees"),
            F.sum("salary").alias("salary_sum"),
            F.count_if(~active_flag).alias("inactive_rows"),
            F.max(ingestion_col).alias("last_ingestion_ts"),
        )
        for name, (active_flag, ingestion_col) in models.items()
    ]
    return reduce(DataFrame.union, summaries)
