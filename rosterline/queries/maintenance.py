"""Warehouse maintenance: late-arriving events, backfill, rollback and retention purge."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.plans.maintenance import (
    backfill_periods,
    load_late_events,
    purge_deleted_entities,
    roll_back_loads,
)
from rosterline.queries import inputs
from rosterline.queries.loads import APPENDED_LOG_SQL
from rosterline.queries.model_sql import CAREER_WINDOW_SQL, MODEL_CTES, models_sql
from rosterline.schemas import IMPORTED_PERIODS


def late_event_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a batch of out-of-order events incrementally and return the inserted or updated periods."""
    warehouse, raw_log = inputs.installation(spark, data_dir)
    changes = load_late_events(
        warehouse,
        raw_log,
        inputs.read_late_batch(spark, data_dir),
        inputs.get_next_load_time(raw_log),
    )
    return changes.withColumns(
        {"old_salary": F.col("old.salary"), "old_valid_to": F.col("old.valid_to")}
    ).drop("old")


REPAIRED_PERIODS_SQL = f"""
WITH {models_sql(prefix="old_")}, {models_sql(f"({APPENDED_LOG_SQL})")}
SELECT n.* EXCLUDE (_stg_ingestion_ts), if(o.employee_id IS NULL, 'inserted', 'updated') AS change_type,
       o.salary AS old_salary, o.valid_to AS old_valid_to
FROM history n LEFT JOIN old_history o ON n.employee_id = o.employee_id AND n.valid_from = o.valid_from
WHERE (n.employee_id, n.full_name, n.department, n.salary, n.is_active, n.valid_to)
      IS DISTINCT FROM (o.employee_id, o.full_name, o.department, o.salary, o.is_active, o.valid_to)
"""


def imported_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all tables from a legacy system's periods and return the generated events."""
    warehouse, raw_log = inputs.installation(spark, data_dir)
    periods = inputs.read_table(spark, data_dir, "imported_history", IMPORTED_PERIODS)
    return backfill_periods(
        warehouse,
        raw_log,
        periods,
        "imported_history",
        inputs.get_next_load_time(raw_log),
    )


BACKFILL_EVENTS_SQL = f"""
WITH kept AS (
    SELECT * FROM imported_history WHERE employee_id IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY employee_id, valid_from
        ORDER BY valid_to DESC, full_name DESC, department DESC, salary DESC, is_active DESC) = 1),
ordered AS (
    SELECT *, row_number() OVER career AS place, lead(valid_from) OVER career AS next_start FROM kept {CAREER_WINDOW_SQL})
SELECT employee_id, full_name, department, salary,
       CASE WHEN NOT is_active THEN 'delete' WHEN place = 1 THEN 'create' ELSE 'update' END AS _de_source_operation,
       valid_from AS _de_source_datetime
FROM ordered
UNION ALL
SELECT employee_id, NULL, NULL, NULL, 'delete', valid_to FROM ordered
WHERE is_active IS NOT FALSE AND valid_to > valid_from AND (next_start IS NULL OR valid_to < next_start)
"""


def load_rollback(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 3, 10),
    end: datetime = datetime(2025, 3, 17),
) -> DataFrame:
    """Roll back the loads ingested in ``[start, end)`` and return the resulting history table."""
    warehouse, raw_log = inputs.installation(spark, data_dir)
    roll_back_loads(warehouse, raw_log, start, end)
    return warehouse.history.read()


_REMAINING_LOADS_SQL = "(FROM raw_employee_events WHERE ingestion_ts < '2025-03-10' OR ingestion_ts >= '2025-03-17')"

ROLLED_BACK_HISTORY_SQL = (
    f"WITH {models_sql(_REMAINING_LOADS_SQL)} SELECT * FROM history"
)


def history_retention_purge(
    spark: SparkSession, data_dir: str, left_before: datetime = datetime(2024, 1, 1)
) -> DataFrame:
    """Purge employees who left before the retention cutoff from all tables and return the resulting history table."""
    warehouse, raw_log = inputs.installation(spark, data_dir)
    purge_deleted_entities(warehouse, raw_log, left_before)
    return warehouse.history.read()


PURGED_HISTORY_SQL = f"""
WITH {MODEL_CTES}
SELECT * FROM history
WHERE employee_id NOT IN (
    SELECT employee_id FROM history WHERE valid_to IS NULL AND NOT is_active AND valid_from < '2024-01-01')
"""
