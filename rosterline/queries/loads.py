"""Batch ingestion into the raw log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterline.queries import inputs
from rosterline.schemas import INGESTION_TIME, EMPLOYEE_ID
from rosterline.sources.raw_log import RawLog
from rosterline.sources.synthetic import DEPARTMENT_NAMES, generate_events


def raw_batch_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the raw log with the late-arriving batch appended as a single load."""
    source_log = inputs.open_raw_log(spark, data_dir)
    raw_log = RawLog(spark, inputs.new_scratch_path(spark, "raw"))
    raw_log.create(source_log.read())
    raw_log.append(
        inputs.read_late_batch(spark, data_dir), inputs.get_next_load_time(source_log)
    )
    return raw_log.read()


APPENDED_LOG_SQL = """
SELECT * FROM raw_employee_events
UNION ALL
SELECT *, (SELECT max(ingestion_ts) + INTERVAL 1 HOUR FROM raw_employee_events) FROM late_employee_events
"""


def count_employees(spark: SparkSession, data_dir: str) -> int:
    """Count the distinct non-null employee IDs in the raw log."""
    return (
        inputs.open_raw_log(spark, data_dir)
        .read()
        .select(EMPLOYEE_ID)
        .dropna()
        .distinct()
        .count()
    )


def synthetic_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a new raw table with rule-based synthetic events for the same number of employees as the real log."""
    raw_log = RawLog(spark, inputs.new_scratch_path(spark, "raw"))
    raw_log.create()
    raw_log.append(generate_events(spark, count_employees(spark, data_dir)))
    return raw_log.read().drop(INGESTION_TIME)


SYNTHETIC_LOG_SQL = f"""
WITH ids AS (
    SELECT 1000 + row_number() OVER () AS id
    FROM (SELECT DISTINCT employee_id FROM raw_employee_events WHERE employee_id IS NOT NULL)),
rules(divisor, operation, pay, days, months, then_months, partial) AS (
    SELECT 1, 'update', 2000 * k, 30 * k, 0, 0, false FROM range(1, 8) AS t(k)
    UNION ALL VALUES
        (1, 'create', 0, 0, 0, 0, false), (10, 'update', 2000, 30, 0, 0, false),
        (15, 'update', 0, 15, 0, 0, false), (20, 'update', 5000, 0, 8, 0, true),
        (25, 'delete', 0, 0, 10, 0, false), (25, 'update', 0, 0, 10, 1, false))
SELECT id AS employee_id,
       if(partial, NULL, format('Employee_{{}} Name', id)) AS full_name,
       if(partial, NULL, {DEPARTMENT_NAMES}[id % 8 + 1]) AS department,
       (50000 + 7 * id % 50000 + pay)::DECIMAL(10, 2) AS salary,
       operation AS _de_source_operation,
       TIMESTAMP '2024-01-01' + to_seconds(37 * id) + to_days(days) + to_months(months) + to_months(then_months)
           AS _de_source_datetime
FROM ids JOIN rules ON id % divisor = 0
"""
