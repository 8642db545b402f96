"""Additional features of a scheduled run: user-defined data tests, published views and repartitioning."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.plans.maintenance import relayout
from rosterline.plans.refresh import refresh, run
from rosterline.plans.views import FORWARD_FILL, Questions, open_views
from rosterline.plans.warehouse import CURRENT_STATE, HISTORY, Partitioning, Warehouse
from rosterline.quality.data_tests import (
    accepted_values,
    listed_in,
    not_null,
    satisfies,
    unique,
)
from rosterline.queries import builds, inputs, lookups
from rosterline.queries.model_sql import MODEL_CTES
from rosterline.schemas import (
    DEPARTMENTS,
    EMPLOYEE_ID,
    EMPLOYEES,
    EVENT_TIME,
    LOOKUP_REQUESTS,
    OPERATION,
)
from rosterline.sources.layout import choose_bucket_count

_WEEK_BEFORE_LAST_LOAD = datetime(2025, 6, 24)


def caller_test_suite_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline with six user-defined data tests and return failing row counts per test and employee."""
    departments = inputs.read_table(spark, data_dir, "departments", DEPARTMENTS)
    suite = {
        "staging": [
            accepted_values(OPERATION, [*EMPLOYEES.operations, "rehire"]).named(
                "operation_accepted"
            )
        ],
        "history": [
            unique(EMPLOYEE_ID, "valid_from").named("period_unique"),
            listed_in("department", departments).named("department_listed"),
            satisfies("salary", F.col("salary") > 0).named("salary_positive"),
        ],
        "current_state": [
            not_null("salary").named("salary_known"),
            unique("full_name").named("name_unique"),
        ],
    }
    target_path = inputs.new_scratch_path(spark, "warehouse")
    run(
        spark, inputs.open_raw_log(spark, data_dir).table.path, target_path, suite=suite
    )
    is_custom_test = F.col("test_name").isin(
        [test.name for tests in suite.values() for test in tests]
    )
    failures = Warehouse(spark, target_path).test_failures.read()
    return failures.where(is_custom_test).select(
        "test_name", "model", EMPLOYEE_ID, "failing_rows"
    )


CALLER_TEST_FAILURES_SQL = f"""
WITH {MODEL_CTES},
failing(test_name, model, employee_id) AS (
    SELECT 'operation_accepted', 'staging', employee_id FROM staging
    WHERE _de_source_operation NOT IN ('create', 'update', 'delete', 'rehire')
    UNION ALL SELECT 'period_unique', 'history', employee_id FROM history
    QUALIFY count(*) OVER (PARTITION BY employee_id, valid_from) > 1
    UNION ALL SELECT 'department_listed', 'history', employee_id FROM history
    WHERE department IS NOT NULL AND department NOT IN (SELECT department FROM departments)
    UNION ALL SELECT 'salary_positive', 'history', employee_id FROM history WHERE salary <= 0
    UNION ALL SELECT 'salary_known', 'current_state', employee_id FROM current_state WHERE salary IS NULL
    UNION ALL SELECT 'name_unique', 'current_state', employee_id FROM current_state
    QUALIFY count(full_name) OVER (PARTITION BY full_name) > 1)
SELECT *, count(*) AS failing_rows FROM failing GROUP BY ALL
"""

_VIEW_SQL = {
    FORWARD_FILL: f"SELECT *, _de_source_datetime AS valid_from FROM ({builds.FORWARD_FILL_SQL})",
    "active_employee_lookup": lookups.ACTIVE_EMPLOYEE_SQL,
    "active_employees": lookups.ACTIVE_STAFF_SQL,
    "highest_paid_employee": f"FROM ({lookups.HIGHEST_PAID_SQL}) WHERE NOT require_salary",
    "salary_history_by_name": lookups.SALARY_HISTORY_SQL,
    "active_employees_as_of": lookups.YEAR_END_STAFF_SQL,
    "first_state_by_name": lookups.FIRST_STATE_SQL,
    "employee_state_at_time": lookups.STATE_AT_TIME_SQL,
}


def published_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of all published views, read from a new session after an initial and an incremental run."""
    source_path = inputs.open_raw_log(spark, data_dir).table.path
    target_path = inputs.new_scratch_path(spark, "warehouse")
    requests = inputs.read_table(spark, data_dir, "lookup_requests", LOOKUP_REQUESTS)
    view_params = Questions(
        102,
        requests,
        state_at=datetime(2024, 1, 12, 15),
        active_at=inputs.YEAR_END_2024,
    )
    run(
        spark,
        source_path,
        target_path,
        until=_WEEK_BEFORE_LAST_LOAD,
        questions=view_params,
    )
    run(spark, source_path, target_path)

    reader_session = spark.newSession()
    table_names = ("staging", HISTORY.name, CURRENT_STATE.name)
    column_renames = dict.fromkeys([EVENT_TIME, "valid_from"], "event_time")
    views = [
        reader_session.table(name)
        .withColumnsRenamed(column_renames)
        .withColumn("view_name", F.lit(name))
        for name in open_views(reader_session, target_path)
        if name not in table_names
    ]
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), views
    )
    return union_df.select(
        "view_name",
        EMPLOYEE_ID,
        *EMPLOYEES.attributes,
        "event_time",
        "valid_to",
        "previous_salary",
    )


_NAMED_VIEWS = [
    f"SELECT '{name}' AS view_name, * FROM ({sql})" for name, sql in _VIEW_SQL.items()
]

VIEW_ROWS_SQL = f"""
SELECT view_name, employee_id, full_name, department, salary, valid_from AS event_time, valid_to, previous_salary
FROM ({" UNION ALL BY NAME ".join(_NAMED_VIEWS)})
"""


def warehouse_relayout(
    spark: SparkSession, data_dir: str, partitioning: Partitioning | None = None
) -> DataFrame:
    """Repartition a warehouse initially sized for one day's loads, refresh it again and return its history.

    Args:
        partitioning: defaults to twice the bucket count the tables need when repartitioned, leaving room for growth.
    """
    warehouse = inputs.new_warehouse(spark, HISTORY, CURRENT_STATE)
    raw_log = inputs.open_raw_log(spark, data_dir)
    for cutoff in (datetime(2023, 1, 2), _WEEK_BEFORE_LAST_LOAD):
        refresh(warehouse, raw_log, until=cutoff)
    relayout(
        warehouse,
        partitioning
        or Partitioning(buckets=2 * choose_bucket_count(warehouse.staging.size())),
    )
    reopened_warehouse = Warehouse(spark, warehouse.location)
    refresh(reopened_warehouse, raw_log)
    return reopened_warehouse.history.read()
