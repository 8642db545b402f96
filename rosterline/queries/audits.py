"""Queries for data tests, raw feed audits and history audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterline.operators.history import (
    build_current_state,
    build_history,
    staged_timeline,
)
from rosterline.operators.staging import clean_events, winning_versions
from rosterline.quality import feed
from rosterline.quality.attributes import (
    find_forward_filled_attributes,
    find_unmatched_departments,
)
from rosterline.quality.data_tests import Verdict, count_failures, standard_suite
from rosterline.quality.integrity import find_history_violations
from rosterline.queries import inputs
from rosterline.queries.model_sql import MODEL_CTES, VALID_EVENTS_SQL, models_sql
from rosterline.schemas import DEPARTMENTS, IMPORTED_PERIODS
from rosterline.sources.scratch import Scratch
from rosterline.sources.table import ParquetTable


def data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures of the ten data tests on models built without the quarantine, to show what it filters out."""
    scratch = Scratch(spark)
    staged = scratch.keep(
        winning_versions(clean_events(inputs.open_raw_log(spark, data_dir).read()))
    )
    models = {
        "staging": staged,
        "history": build_history(staged),
        "current_state": build_current_state(staged),
    }
    failure_counts = scratch.keep(count_failures(models, standard_suite()))
    Verdict.of(failure_counts).log()
    return failure_counts


TEST_FAILURES_SQL = f"""
WITH {models_sql(quarantine=False)},
counted(model, column_name, test, failures) AS (
    SELECT 'staging', unnest(['employee_id', '_de_source_operation', '_de_source_datetime']), 'not_null',
           count(*) - unnest([count(employee_id), count(_de_source_operation), count(_de_source_datetime)])
    FROM staging
    UNION ALL
    SELECT 'staging', '_de_source_operation', 'accepted_values', count(*)
    FROM staging WHERE _de_source_operation NOT IN ('create', 'update', 'delete')
    UNION ALL
    SELECT 'history', unnest(['employee_id', 'valid_from']), 'not_null',
           count(*) - unnest([count(employee_id), count(valid_from)])
    FROM history
    UNION ALL
    SELECT 'current_state', unnest(['employee_id', 'is_active', 'effective_as_of']), 'not_null',
           count(*) - unnest([count(employee_id), count(is_active), count(effective_as_of)])
    FROM current_state
    UNION ALL
    SELECT 'current_state', 'employee_id', 'unique', count(employee_id)
    FROM (SELECT employee_id FROM current_state GROUP BY employee_id HAVING count(*) > 1))
SELECT *, failures = 0 AS passed FROM counted
"""


def event_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw rows that violate a staging rule to a quarantine table, with their reasons, and return it."""
    quarantine = ParquetTable(spark, inputs.new_scratch_path(spark, "quarantine"))
    quarantine.replace(
        feed.find_rule_violations(inputs.open_raw_log(spark, data_dir).read())
    )
    return quarantine.read()


RULE_VIOLATIONS_SQL = """
SELECT *,
       concat_ws(',',
           CASE WHEN employee_id IS NULL THEN 'null_employee_id' END,
           CASE WHEN _de_source_datetime IS NULL THEN 'null_time' END,
           CASE WHEN _de_source_operation IS NULL THEN 'null_operation' END,
           CASE WHEN lower(_de_source_operation) NOT IN ('create', 'update', 'delete') THEN 'unknown_operation' END
       ) AS reasons,
       employee_id IS NULL OR _de_source_datetime IS NULL AS blocked
FROM raw_employee_events WHERE reasons <> ''
"""


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events ingested more than once, with their copy, load and version counts."""
    return feed.find_duplicate_events(inputs.open_raw_log(spark, data_dir).read())


DUPLICATE_EVENTS_SQL = f"""
SELECT employee_id, _de_source_datetime, count(*) AS copies, count(DISTINCT ingestion_ts) AS loads,
       count(DISTINCT version) AS versions, min(ingestion_ts) AS first_ingestion_ts,
       max(ingestion_ts) AS last_ingestion_ts, count(DISTINCT version) FILTER (in_last_load) > 1 AS tied
FROM (SELECT *, (full_name, department, salary, lower(_de_source_operation)) AS version,
             ingestion_ts = max(ingestion_ts) OVER (PARTITION BY employee_id, _de_source_datetime) AS in_last_load
      FROM {VALID_EVENTS_SQL})
GROUP BY employee_id, _de_source_datetime HAVING copies > 1
"""


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows received and rejected, events inserted and overwritten, and employees affected per load."""
    return feed.audit_loads(inputs.open_raw_log(spark, data_dir).read())


LOAD_AUDIT_SQL = """
SELECT ingestion_ts, count(*) AS rows_received, count(*) FILTER (NOT usable) AS rows_rejected,
       count(DISTINCT event) FILTER (usable AND new_event) AS events_inserted,
       count(DISTINCT event) FILTER (usable AND NOT new_event) AS events_overwritten,
       count(DISTINCT employee_id) FILTER (usable) AS employees_touched,
       count(DISTINCT employee_id) FILTER (usable AND new_employee) AS employees_new
FROM (SELECT *, (employee_id, _de_source_datetime) AS event,
             employee_id IS NOT NULL AND _de_source_datetime IS NOT NULL AS usable,
             ingestion_ts = min(ingestion_ts) OVER (PARTITION BY employee_id, _de_source_datetime) AS new_event,
             ingestion_ts = min(ingestion_ts) OVER (PARTITION BY employee_id, usable) AS new_employee
      FROM raw_employee_events)
GROUP BY ingestion_ts
"""


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of arrival lag per ingestion month."""
    return feed.summarise_arrival_lags(inputs.open_raw_log(spark, data_dir).read())


ARRIVAL_LAGS_SQL = f"""
SELECT date_trunc('month', ingestion_ts)::DATE AS arrival_month,
       CASE WHEN micros < 0 THEN 'early' WHEN micros <= 86400000000 THEN 'within_day'
            WHEN micros <= 7 * 86400000000 THEN 'within_week' ELSE 'beyond_week' END AS band,
       count(*) AS row_count, count(DISTINCT employee_id) AS employees,
       floor(max(micros)::DECIMAL(30, 0) * 0.000001)::BIGINT AS max_lag_seconds,
       count(*) / sum(count(*)) OVER (PARTITION BY arrival_month) AS share
FROM (SELECT *, epoch_us(ingestion_ts) - epoch_us(_de_source_datetime) AS micros FROM {VALID_EVENTS_SQL})
GROUP BY arrival_month, band
"""


def lifecycle_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged events that indicate a missing create, a repeated create or a repeated delete."""
    return feed.find_lifecycle_issues(inputs.open_raw_log(spark, data_dir).read())


LIFECYCLE_ISSUES_SQL = f"""
WITH {MODEL_CTES},
steps AS (
    SELECT employee_id, _de_source_datetime, _de_source_operation AS operation,
           lag(_de_source_operation) OVER career AS previous_operation,
           lag(_de_source_datetime) OVER career AS previous_time
    FROM staging WINDOW career AS (PARTITION BY employee_id ORDER BY _de_source_datetime))
SELECT employee_id, _de_source_datetime,
       CASE WHEN previous_time IS NULL THEN if(operation = 'create', NULL, 'no_create')
            WHEN previous_operation = 'delete' THEN if(operation = 'delete', 'repeated_delete', NULL)
            WHEN operation = 'create' THEN 'repeated_create' END AS issue,
       operation, previous_operation, previous_time
FROM steps WHERE issue IS NOT NULL
"""


def history_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count integrity violations per employee in the history imported from the legacy system."""
    return find_history_violations(
        inputs.read_table(spark, data_dir, "imported_history", IMPORTED_PERIODS)
    )


HISTORY_VIOLATIONS_SQL = """
WITH steps AS (
    SELECT *, employee_id IS NOT NULL AND valid_from IS NOT NULL AS keyed,
           lag(valid_from) OVER career AS previous_start, lead(valid_from) OVER career AS next_start
    FROM imported_history
    WINDOW career AS (PARTITION BY employee_id, valid_from IS NULL ORDER BY valid_from, valid_to NULLS LAST))
SELECT employee_id, count(*) FILTER (NOT keyed) AS missing_keys,
       count(*) FILTER (keyed AND valid_from = previous_start) AS repeated_keys,
       count(*) FILTER (keyed AND valid_to <= valid_from) AS empty_periods,
       count(*) FILTER (keyed AND coalesce(valid_to, TIMESTAMP 'infinity') > next_start) AS overlapping_rows,
       count(*) FILTER (keyed AND valid_to < next_start) AS gap_rows,
       count(*) FILTER (keyed AND valid_to IS NULL) AS open_rows
FROM steps GROUP BY employee_id
HAVING open_rows <> 1 OR missing_keys + repeated_keys + empty_periods + overlapping_rows + gap_rows > 0
"""


def inherited_attribute_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forward-filled attributes in active employees' current state, with the age of each value."""
    return find_forward_filled_attributes(
        staged_timeline(inputs.open_raw_log(spark, data_dir).read()).rows
    )


FORWARD_FILLED_ATTRIBUTES_SQL = f"""
WITH {MODEL_CTES},
cells AS (
    SELECT employee_id, _de_source_datetime, unnest(['full_name', 'department', 'salary']) AS attribute,
           unnest([full_name, department, salary::VARCHAR]) AS sent
    FROM staging)
SELECT employee_id, effective_as_of, attribute, max(_de_source_datetime) FILTER (sent IS NOT NULL) AS last_sent_at,
       (epoch_us(effective_as_of) - epoch_us(last_sent_at)) // 86400000000 AS days_inherited
FROM cells JOIN current_state USING (employee_id) WHERE is_active
GROUP BY employee_id, effective_as_of, attribute HAVING last_sent_at IS DISTINCT FROM effective_as_of
"""


def unlisted_department_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active headcount and salary totals for each department missing from the lookup table."""
    departments = inputs.read_table(spark, data_dir, "departments", DEPARTMENTS)
    return find_unmatched_departments(
        inputs.current_state(spark, data_dir), departments
    )


UNMATCHED_DEPARTMENTS_SQL = f"""
WITH {MODEL_CTES}
SELECT department, count(*) AS headcount, coalesce(sum(salary), 0)::DECIMAL(20, 2) AS salary_sum,
       (SELECT min(d.department) FROM departments d
        WHERE lower(trim(d.department, ' ')) = lower(trim(c.department, ' '))) AS probably_meant
FROM current_state c ANTI JOIN departments USING (department) WHERE is_active GROUP BY department
"""
