"""Headcount and workforce movements over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterline.analytics import workforce
from rosterline.functions.time import Months
from rosterline.queries import inputs
from rosterline.queries.inputs import REPORTING_MONTHS
from rosterline.queries.model_sql import (
    CAREER_WINDOW_SQL,
    MODEL_CTES,
    MONTHS_CTE,
    VALID_EVENTS_SQL,
    valid_at_sql,
)
from rosterline.schemas import EMPLOYEE_ID
from rosterline.sources.layout import Layout
from rosterline.sources.table import ParquetTable


def month_end_snapshots(
    spark: SparkSession, data_dir: str, months: Months = REPORTING_MONTHS
) -> DataFrame:
    """Write month-end snapshots of active employees to a table partitioned by month and return its rows."""
    snapshot_table = ParquetTable(
        spark, inputs.new_scratch_path(spark, "month_end_snapshots")
    )
    staff_df = workforce.staff_at_month_ends(inputs.history(spark, data_dir), months)
    snapshot_table.replace(staff_df, Layout.by_time("month_end", sort=[EMPLOYEE_ID]))
    return snapshot_table.read()


MONTH_END_STAFF_SQL = f"""
WITH {MODEL_CTES}, {MONTHS_CTE}
SELECT moment::DATE AS month_end, employee_id, full_name, department, salary
FROM months JOIN history ON {valid_at_sql("moment")} WHERE is_active
"""


def daily_headcount(
    spark: SparkSession,
    data_dir: str,
    first_day: date = REPORTING_MONTHS.first,
    last_day: date = REPORTING_MONTHS.last,
) -> DataFrame:
    """Compute headcount and total annual salary per department and day."""
    return workforce.headcount_per_day(
        inputs.history(spark, data_dir), first_day, last_day
    )


DAILY_HEADCOUNT_SQL = f"""
WITH {MODEL_CTES}
SELECT moment::DATE AS report_date, department, count(*) AS headcount,
       coalesce(sum(salary), 0)::DECIMAL(20, 2) AS salary_sum
FROM generate_series(TIMESTAMP '2023-01-01 23:59:59', TIMESTAMP '2025-06-30 23:59:59', INTERVAL 1 DAY) AS t(moment)
JOIN history ON {valid_at_sql("moment")} WHERE is_active GROUP BY report_date, department
"""


def headcount_restatement(
    spark: SparkSession, data_dir: str, months: Months = REPORTING_MONTHS
) -> DataFrame:
    """Compare each month-end headcount as known at the time with the restated figure after late-arriving events."""
    return workforce.restated_headcounts(
        inputs.open_raw_log(spark, data_dir).read(), months
    )


RESTATED_HEADCOUNTS_SQL = f"""
WITH {MODEL_CTES}, {MONTHS_CTE},
reported AS (
    SELECT moment, employee_id, true AS was FROM months
    JOIN {VALID_EVENTS_SQL} ON _de_source_datetime <= moment AND ingestion_ts <= closes
    QUALIFY lower(_de_source_operation) <> 'delete' AND row_number() OVER (
        PARTITION BY moment, employee_id
        ORDER BY _de_source_datetime DESC, ingestion_ts DESC, full_name DESC, department DESC, salary DESC,
                 lower(_de_source_operation) DESC) = 1),
settled AS (SELECT moment, employee_id, true AS still FROM months JOIN history ON {valid_at_sql("moment")} WHERE is_active)
SELECT moment::DATE AS month_end, count(was) AS reported_headcount, count(still) AS final_headcount,
       count(still) FILTER (was IS NULL) AS added, count(was) FILTER (still IS NULL) AS removed
FROM months LEFT JOIN (FROM reported FULL JOIN settled USING (moment, employee_id)) USING (moment) GROUP BY month_end
"""

_TRANSITIONS_CTE = f"""
steps AS (
    SELECT *, is_active IS TRUE AS active, lag(is_active) OVER career IS TRUE AS was_active,
           lag(department) OVER career AS old_department, lag(salary) OVER career AS old_salary,
           min(valid_from) FILTER (is_active) OVER career AS hired
    FROM history {CAREER_WINDOW_SQL})"""


def monthly_workforce_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hires, rehires, leavers and transfers per month and department."""
    return workforce.movements_per_month(inputs.build_history_timeline(spark, data_dir))


MOVEMENTS_SQL = f"""
WITH {MODEL_CTES}, {_TRANSITIONS_CTE},
moves(valid_from, department, kind) AS (
    SELECT valid_from, department, if(valid_from = hired, 'hire', 'rehire') FROM steps WHERE active AND NOT was_active
    UNION ALL
    SELECT valid_from, old_department, 'leaver' FROM steps WHERE was_active AND NOT active
    UNION ALL
    SELECT valid_from, unnest([department, old_department]), unnest(['in', 'out'])
    FROM steps WHERE active AND was_active AND department IS DISTINCT FROM old_department)
SELECT date_trunc('month', valid_from)::DATE AS month_start, department,
       count(*) FILTER (kind = 'hire') AS hires, count(*) FILTER (kind = 'rehire') AS rehires,
       count(*) FILTER (kind = 'leaver') AS leavers, count(*) FILTER (kind = 'in') AS transfers_in,
       count(*) FILTER (kind = 'out') AS transfers_out
FROM moves GROUP BY month_start, department
"""


def department_transfer_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transfers and their salary changes by source and destination department."""
    return workforce.transfer_flows(inputs.build_history_timeline(spark, data_dir))


TRANSFER_FLOWS_SQL = f"""
WITH {MODEL_CTES}, {_TRANSITIONS_CTE}
SELECT old_department AS from_department, department AS to_department, count(*) AS transfers,
       count(DISTINCT employee_id) AS employees, count(*) / sum(count(*)) OVER (PARTITION BY old_department) AS share,
       coalesce(sum(salary - old_salary), 0)::DECIMAL(21, 2) AS salary_change_sum
FROM steps WHERE active AND was_active AND department <> old_department GROUP BY old_department, department
"""


def hire_cohort_retention(
    spark: SparkSession, data_dir: str, months: Months = REPORTING_MONTHS
) -> DataFrame:
    """Compute the retention rate of each monthly hire cohort by months since hire."""
    return workforce.cohort_retention(inputs.history(spark, data_dir), months)


COHORT_RETENTION_SQL = f"""
WITH {MODEL_CTES}, {MONTHS_CTE},
hires AS (
    SELECT employee_id, date_trunc('month', min(valid_from)) AS cohort FROM history WHERE is_active
    GROUP BY employee_id HAVING cohort >= '2023-01-01'),
present AS (SELECT moment, employee_id, is_active FROM months JOIN history ON {valid_at_sql("moment")} WHERE is_active)
SELECT cohort::DATE AS cohort_month, date_diff('month', cohort, opens)::INTEGER AS months_after,
       count(*) AS cohort_size, count(is_active) AS retained, count(is_active) / count(*) AS retention
FROM hires JOIN months ON opens >= cohort LEFT JOIN present USING (moment, employee_id)
GROUP BY cohort_month, months_after
"""
