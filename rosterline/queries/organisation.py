"""Reporting hierarchy queries on the v2 feed, which includes manager IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterline.analytics.organisation import resolve_reporting_chains, team_totals
from rosterline.operators.history import current_state_of_log
from rosterline.queries import inputs
from rosterline.queries.model_sql import models_sql
from rosterline.schemas import EMPLOYEES_V2

_HIERARCHY_CTES = f"""
WITH RECURSIVE {models_sql("employee_events_v2", EMPLOYEES_V2.attributes)},
links AS (SELECT employee_id AS below, manager_id AS above FROM current_state WHERE manager_id IS NOT NULL),
reaches AS (FROM links UNION SELECT r.below, l.above FROM reaches r JOIN links l ON r.above = l.below)"""


def _load_organisation(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_log = inputs.open_raw_log_v2(spark, data_dir)
    return current_state_of_log(raw_log.read(), raw_log.log)


def reporting_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's top-level manager and hierarchy depth, flagging chains that lead into a cycle."""
    return resolve_reporting_chains(_load_organisation(spark, data_dir))


MANAGEMENT_CHAINS_SQL = f"""{_HIERARCHY_CTES},
climbs AS (
    SELECT below AS employee_id, count(*) AS steps, max(above) FILTER (above NOT IN (SELECT below FROM links)) AS top
    FROM reaches GROUP BY below)
SELECT employee_id, manager_id, if(manager_id IS NULL, employee_id, top) AS top_id,
       if(top_id IS NULL, NULL, coalesce(steps, 0))::INTEGER AS depth, top_id IS NULL AS in_ring
FROM current_state LEFT JOIN climbs USING (employee_id)
"""


def manager_team_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up active headcount and salaries across each manager's direct and indirect reports."""
    return team_totals(_load_organisation(spark, data_dir))


TEAM_TOTALS_SQL = f"""{_HIERARCHY_CTES}
SELECT above AS manager_id, count(*) FILTER (c.manager_id = above) AS direct_reports, count(*) AS team_size,
       coalesce(sum(salary), 0)::DECIMAL(22, 2) AS team_salary
FROM reaches JOIN current_state c ON below = employee_id WHERE is_active AND below <> above GROUP BY above
"""
