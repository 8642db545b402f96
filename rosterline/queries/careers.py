"""Queries that track changes to each employee over time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rosterline.analytics import careers
from rosterline.queries import inputs
from rosterline.queries.model_sql import CAREER_WINDOW_SQL, MODEL_CTES, valid_at_sql


def attribute_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return old and new values for each name, department, salary or active flag change, ignoring no-op updates."""
    return careers.attribute_changes(inputs.build_history_timeline(spark, data_dir))


ATTRIBUTE_CHANGES_SQL = f"""
WITH {MODEL_CTES},
cells AS (
    SELECT employee_id, valid_from AS changed_at,
           unnest(['full_name', 'department', 'salary', 'is_active']) AS attribute,
           unnest([full_name, department, salary::VARCHAR, is_active::VARCHAR]) AS new_value
    FROM history)
SELECT employee_id, changed_at, attribute,
       lag(new_value) OVER (PARTITION BY employee_id, attribute ORDER BY changed_at) AS old_value, new_value
FROM cells QUALIFY old_value IS DISTINCT FROM new_value
"""


def salary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all salary changes, with the amount and how long the previous salary was in effect."""
    return careers.raises_and_cuts(inputs.build_history_timeline(spark, data_dir))


SALARY_CHANGES_SQL = f"""
WITH {MODEL_CTES},
new_salaries AS (
    SELECT *, lag(salary) OVER career AS previous_salary FROM history {CAREER_WINDOW_SQL}
    QUALIFY salary IS DISTINCT FROM previous_salary)
SELECT employee_id, valid_from AS changed_at, department, previous_salary, salary,
       salary - previous_salary AS change_amount,
       change_amount::DOUBLE / nullif(previous_salary, 0)::DOUBLE AS change_ratio,
       (epoch_us(valid_from) - epoch_us(lag(valid_from) OVER career)) // 86400000000 AS days_unchanged
FROM new_salaries {CAREER_WINDOW_SQL} QUALIFY days_unchanged IS NOT NULL
"""


def employment_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous employment spell, with the gap in days since the previous one."""
    return careers.spells_of_employment(inputs.build_history_timeline(spark, data_dir))


EMPLOYMENT_SPELLS_SQL = f"""
WITH {MODEL_CTES},
numbered AS (SELECT *, count(*) FILTER (is_active IS NOT TRUE) OVER career AS breaks FROM history {CAREER_WINDOW_SQL}),
spells AS (
    SELECT employee_id, min(valid_from) AS started_at, arg_max_null(valid_to, valid_from) AS ended_at,
           arg_min_null(department, valid_from) AS first_department,
           arg_max_null(department, valid_from) AS last_department
    FROM numbered WHERE is_active GROUP BY employee_id, breaks)
SELECT employee_id, row_number() OVER w AS spell_no, started_at, ended_at, first_department, last_department,
       (epoch_us(started_at) - epoch_us(lag(ended_at) OVER w)) // 86400000000 AS days_away
FROM spells WINDOW w AS (PARTITION BY employee_id ORDER BY started_at)
"""


def state_diff_between_dates(
    spark: SparkSession,
    data_dir: str,
    old_moment: datetime = datetime(2023, 12, 31, 23, 59, 59),
    new_moment: datetime = inputs.YEAR_END_2024,
) -> DataFrame:
    """Return the employees who joined, left or have different attributes between two points in time."""
    return careers.diff_workforce(
        inputs.history(spark, data_dir), old_moment, new_moment
    )


WORKFORCE_DIFFERENCE_SQL = f"""
WITH {MODEL_CTES},
o AS (FROM history WHERE is_active AND {valid_at_sql("TIMESTAMP '2023-12-31 23:59:59'")}),
n AS (FROM history WHERE is_active AND {valid_at_sql("TIMESTAMP '2024-12-31 23:59:59'")})
SELECT employee_id,
       CASE WHEN o.is_active IS NULL THEN 'joined' WHEN n.is_active IS NULL THEN 'left'
            ELSE 'changed' END AS change_type,
       o.full_name AS old_full_name, n.full_name AS new_full_name, o.department AS old_department,
       n.department AS new_department, o.salary AS old_salary, n.salary AS new_salary
FROM o FULL JOIN n USING (employee_id)
WHERE (o.is_active, o.full_name, o.department, o.salary)
      IS DISTINCT FROM (n.is_active, n.full_name, n.department, n.salary)
"""
