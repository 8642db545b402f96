"""Change data capture and history reconciliation using full workforce extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.functions.time import moment
from rosterline.operators.extracts import EXTRACTED_AT, extract_times, reconcile
from rosterline.plans.capture import capture_extracts
from rosterline.queries import inputs
from rosterline.queries.model_sql import MODEL_CTES, valid_at_sql
from rosterline.schemas import INGESTION_TIME, EXTRACTS
from rosterline.sources.raw_log import RawLog
from rosterline.sources.scratch import Scratch
from rosterline.sources.table import ParquetTable

_EXTRACT_CTES = """
listings AS (
    FROM workforce_extracts WHERE employee_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY extracted_at, employee_id ORDER BY full_name DESC, department DESC, salary DESC) = 1),
times AS (SELECT DISTINCT extracted_at FROM listings)"""


def snapshot_change_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture changes from the extracts into a raw log in two runs: first without the latest extract, then with it."""
    extracts = inputs.read_table(spark, data_dir, "workforce_extracts", EXTRACTS)
    scratch = Scratch(spark)
    raw_log = RawLog(spark, scratch.path("raw"))
    rejects = ParquetTable(spark, scratch.path("rejects"))
    for latest_extract_time in extract_times(extracts)[-1:]:
        capture_extracts(
            extracts.where(F.col(EXTRACTED_AT) < moment(latest_extract_time)),
            raw_log,
            rejects,
        )
    capture_extracts(extracts, raw_log, rejects)
    return raw_log.read().drop(INGESTION_TIME)


CAPTURED_EVENTS_SQL = f"""
WITH {_EXTRACT_CTES},
steps AS (
    SELECT *, lag(extracted_at) OVER w AS earlier, lead(extracted_at) OVER w AS later
    FROM times WINDOW w AS (ORDER BY extracted_at)),
compared AS (
    SELECT *, max(extracted_at) OVER past AS seen, lead(extracted_at) OVER career AS seen_next,
           (full_name IS NOT NULL AND full_name IS DISTINCT FROM last_value(full_name IGNORE NULLS) OVER past)
           OR (department IS NOT NULL AND department IS DISTINCT FROM last_value(department IGNORE NULLS) OVER past)
           OR (salary IS NOT NULL AND salary IS DISTINCT FROM last_value(salary IGNORE NULLS) OVER past) AS changed
    FROM listings JOIN steps USING (extracted_at)
    WINDOW career AS (PARTITION BY employee_id ORDER BY extracted_at),
           past AS (career ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT employee_id, full_name, department, salary, if(seen IS NULL, 'create', 'update') AS _de_source_operation,
       extracted_at AS _de_source_datetime
FROM compared WHERE seen IS NULL OR seen < earlier OR changed
UNION ALL
SELECT employee_id, full_name, department, salary, 'delete', later FROM compared WHERE later IS DISTINCT FROM seen_next
"""


def extract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between the log-derived history and the extracts, indicating missing or incorrect events."""
    extracts = inputs.read_table(spark, data_dir, "workforce_extracts", EXTRACTS)
    return reconcile(inputs.history(spark, data_dir), extracts)


EXTRACT_MISMATCHES_SQL = f"""
WITH {MODEL_CTES}, {_EXTRACT_CTES},
periods AS (FROM times JOIN history ON {valid_at_sql("extracted_at")})
SELECT extracted_at, employee_id,
       CASE WHEN e.employee_id IS NULL THEN if(is_active, 'not_listed', NULL)
            WHEN h.employee_id IS NULL THEN 'no_period'
            WHEN is_active IS NOT TRUE THEN 'inactive'
            WHEN coalesce(e.full_name, h.full_name) IS DISTINCT FROM h.full_name
              OR coalesce(e.department, h.department) IS DISTINCT FROM h.department
              OR coalesce(e.salary, h.salary) IS DISTINCT FROM h.salary THEN 'different' END AS issue,
       e.full_name AS extract_full_name, h.full_name AS history_full_name,
       e.department AS extract_department, h.department AS history_department,
       e.salary AS extract_salary, h.salary AS history_salary
FROM listings e FULL JOIN periods h USING (extracted_at, employee_id) WHERE issue IS NOT NULL
"""
