"""Business lookup queries against the materialized marts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.analytics import lookups
from rosterline.analytics.name_search import find_by_name
from rosterline.operators.history import get_current_state
from rosterline.plans.warehouse import CURRENT_STATE, HISTORY
from rosterline.queries import inputs
from rosterline.queries.model_sql import CAREER_WINDOW_SQL, MODEL_CTES, valid_at_sql
from rosterline.schemas import EMPLOYEES, LOOKUP_REQUESTS
from rosterline.sources.table import ParquetTable

_STAFF_SELECT_SQL = (
    f"WITH {MODEL_CTES} SELECT employee_id, full_name, department, salary"
)


def active_employee_lookup(
    spark: SparkSession, data_dir: str, employee_id: int = 102
) -> DataFrame:
    """Return an active employee's current name, department and salary."""
    current_table = inputs.materialize_mart(spark, data_dir, CURRENT_STATE)
    return lookups.active_employee(current_table.read_key(employee_id), employee_id)


ACTIVE_EMPLOYEE_SQL = (
    f"{_STAFF_SELECT_SQL} FROM current_state WHERE is_active AND employee_id = 102"
)


def active_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all currently active employees."""
    return lookups.active_staff(
        inputs.materialize_mart(spark, data_dir, CURRENT_STATE).read()
    )


ACTIVE_STAFF_SQL = f"{_STAFF_SELECT_SQL} FROM current_state WHERE is_active"


def highest_paid_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-paid active employee, once with null salaries ranked first and once with them excluded."""
    current_df = inputs.materialize_mart(spark, data_dir, CURRENT_STATE).read()
    nulls_first_df, non_null_df = (
        lookups.highest_paid(current_df, require_salary=required).select(
            F.lit(required).alias("require_salary"), "*"
        )
        for required in (False, True)
    )
    return nulls_first_df.union(non_null_df)


HIGHEST_PAID_SQL = f"""
WITH staff AS ({ACTIVE_STAFF_SQL})
(SELECT false AS require_salary, * FROM staff ORDER BY salary DESC NULLS FIRST, employee_id LIMIT 1)
UNION ALL
(SELECT true, * FROM staff WHERE salary IS NOT NULL ORDER BY salary DESC, employee_id LIMIT 1)
"""


def active_employees_as_of(
    spark: SparkSession, data_dir: str, when: datetime = inputs.YEAR_END_2024
) -> DataFrame:
    """Return the active employees and their attributes as of ``when``."""
    return lookups.active_staff_at(
        inputs.materialize_mart(spark, data_dir, HISTORY).read(), when
    )


YEAR_END_STAFF_SQL = f"""{_STAFF_SELECT_SQL} FROM history WHERE is_active AND {valid_at_sql("TIMESTAMP '2024-12-31 23:59:59'")}"""


def employee_state_at_time(
    spark: SparkSession,
    data_dir: str,
    employee_id: int = 102,
    when: datetime = datetime(2024, 1, 12, 15),
) -> DataFrame:
    """Return an employee's name, department and salary as of ``when``."""
    return lookups.state_at(
        inputs.materialize_mart(spark, data_dir, HISTORY).read_key(employee_id),
        employee_id,
        when,
    )


STATE_AT_TIME_SQL = f"""
{_STAFF_SELECT_SQL} FROM history WHERE employee_id = 102 AND {valid_at_sql("TIMESTAMP '2024-01-12 15:00:00'")}
"""


def _read_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read_table(spark, data_dir, "lookup_requests", LOOKUP_REQUESTS)


def _get_periods_for_requested_names(spark: SparkSession, data_dir: str) -> DataFrame:
    history_table = inputs.materialize_mart(spark, data_dir, HISTORY)
    current_table = ParquetTable(
        spark, inputs.new_scratch_path(spark, CURRENT_STATE.name)
    )
    current_table.replace(
        get_current_state(history_table.read()),
        CURRENT_STATE.layout(EMPLOYEES, history_table.size()),
    )
    return lookups.get_history_by_name(
        history_table.read(),
        current_table.read(),
        _read_lookup_requests(spark, data_dir),
    )


_REQUESTED_NAMES_FROM_CLAUSE = """
FROM history
WHERE employee_id IN (SELECT employee_id FROM current_state WHERE full_name IN (SELECT full_name FROM lookup_requests))
"""


def salary_history_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all periods, each with the previous salary, for employees whose current name matches a request."""
    return lookups.salary_history(_get_periods_for_requested_names(spark, data_dir))


SALARY_HISTORY_SQL = f"{_STAFF_SELECT_SQL}, valid_from, valid_to, lag(salary) OVER career AS previous_salary {_REQUESTED_NAMES_FROM_CLAUSE} {CAREER_WINDOW_SQL}"


def first_state_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the initial state of each employee whose current name matches a request."""
    return lookups.first_state(_get_periods_for_requested_names(spark, data_dir))


FIRST_STATE_SQL = f"{_STAFF_SELECT_SQL} {_REQUESTED_NAMES_FROM_CLAUSE} QUALIFY valid_from = min(valid_from) OVER (PARTITION BY employee_id)"


def point_in_time_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee's state as of the requested time for each point-in-time lookup request."""
    return lookups.lookup_periods_as_of(
        inputs.materialize_mart(spark, data_dir, HISTORY).read(),
        _read_lookup_requests(spark, data_dir),
    )


AS_OF_LOOKUPS_SQL = f"""
WITH {MODEL_CTES}
SELECT request_id, r.employee_id, as_of, valid_from IS NOT NULL AS found,
       h.full_name, department, salary, is_active, valid_from
FROM lookup_requests r
LEFT JOIN history h ON r.employee_id = h.employee_id AND {valid_at_sql("coalesce(as_of, TIMESTAMP '99999-01-01')")}
WHERE r.employee_id IS NOT NULL
"""


def requested_name_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match requested names to employees, allowing for former names, formatting differences and typos."""
    return find_by_name(
        inputs.materialize_mart(spark, data_dir, HISTORY).read(),
        _read_lookup_requests(spark, data_dir),
    )
