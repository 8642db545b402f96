"""Full builds, incremental builds and schema evolution for the staging, history and current state tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.operators.history import changed_keys
from rosterline.operators.staging import filter_by_ingestion_time, is_usable
from rosterline.plans.refresh import run_data_tests, refresh, run
from rosterline.plans.views import Questions, register_forward_fill, summarise_models
from rosterline.plans.warehouse import CURRENT_STATE, HISTORY, Mart, Warehouse
from rosterline.queries import inputs
from rosterline.queries.model_sql import (
    MODEL_CTES,
    VALID_EVENTS_SQL,
    models_sql,
    staged_sql,
)
from rosterline.schemas import (
    INGESTION_TIME,
    EMPLOYEE_ID,
    EMPLOYEES_V2,
    STAGED_INGESTION_TIME,
)

# Ingestion time cutoffs for successive runs; None means no cutoff.
RUN_CUTOFFS = (datetime(2025, 1, 1), datetime(2025, 6, 24), None)

SAMPLE_QUERY_PARAMS = Questions(
    102,
    "Alice Johnson",
    state_at=datetime(2024, 1, 12, 15),
    active_at=inputs.YEAR_END_2024,
)


def _build_warehouse(
    spark: SparkSession,
    data_dir: str,
    *marts: Mart,
    cuts: Sequence[datetime | None] = (None,),
) -> Warehouse:
    """Create a warehouse and refresh it once per cutoff. The first run is a full build; the rest are incremental."""
    warehouse = inputs.new_warehouse(spark, *marts)
    raw_log = inputs.open_raw_log(spark, data_dir)
    for cutoff in cuts:
        refresh(warehouse, raw_log, until=cutoff)
    return warehouse


def staging_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging table after a full build from the raw log."""
    return _build_warehouse(spark, data_dir).staging.read()


def staging_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging table after three runs, each loading only the rows above the ingestion watermark."""
    return _build_warehouse(spark, data_dir, cuts=RUN_CUTOFFS).staging.read()


STAGING_SQL = f"WITH {MODEL_CTES} SELECT * FROM staging"


def staging_time_range_read(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 12, 1),
    end: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Read the staged events in a business time range, using partition pruning."""
    return _build_warehouse(spark, data_dir).staging.read_range(start, end)


STAGED_MONTH_SQL = f"{STAGING_SQL} WHERE _de_source_datetime >= '2024-12-01' AND _de_source_datetime < '2025-01-01'"


def forward_fill_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view that forward-fills partial updates in the staging table."""
    return register_forward_fill(_build_warehouse(spark, data_dir))


FORWARD_FILL_SQL = f"WITH {MODEL_CTES} SELECT * FROM filled"


def history_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate and return the SCD Type 2 history table from the full raw log."""
    warehouse = _build_warehouse(spark, data_dir, HISTORY)
    run_data_tests(warehouse, [HISTORY.name]).require(EMPLOYEE_ID, "valid_from")
    return warehouse.history.read()


def history_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history after three runs, each recomputing only the employees with newly ingested events."""
    return _build_warehouse(spark, data_dir, HISTORY, cuts=RUN_CUTOFFS).history.read()


HISTORY_SQL = f"WITH {MODEL_CTES} SELECT * FROM history"


def current_state_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate and return the current state table from the full raw log."""
    warehouse = _build_warehouse(spark, data_dir, CURRENT_STATE)
    run_data_tests(warehouse, [CURRENT_STATE.name]).require(EMPLOYEE_ID)
    return warehouse.current_state.read()


def current_state_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state after three runs, each upserting only the employees with newly ingested events."""
    return _build_warehouse(
        spark, data_dir, CURRENT_STATE, cuts=RUN_CUTOFFS
    ).current_state.read()


CURRENT_STATE_SQL = f"WITH {MODEL_CTES} SELECT * FROM current_state"


def full_refresh_run(
    spark: SparkSession, data_dir: str, questions: Questions = SAMPLE_QUERY_PARAMS
) -> DataFrame:
    """Run a full refresh through the pipeline entry point and return control totals for every model."""
    source_path = inputs.open_raw_log(spark, data_dir).table.path
    run(
        spark,
        source_path,
        inputs.new_scratch_path(spark, "warehouse"),
        "full",
        questions=questions,
    )
    return summarise_models(spark)


MODEL_TOTALS_SQL = f"""
WITH {MODEL_CTES},
all_rows(model, employee_id, salary, inactive, arrival) AS (
    SELECT 'staging', employee_id, salary, _de_source_operation = 'delete', ingestion_ts FROM staging UNION ALL
    SELECT 'forward_filled', employee_id, salary, _de_source_operation = 'delete', ingestion_ts FROM filled UNION ALL
    SELECT 'history', employee_id, salary, NOT is_active, _stg_ingestion_ts FROM history UNION ALL
    SELECT 'current_state', employee_id, salary, NOT is_active, _stg_ingestion_ts FROM current_state)
SELECT model, count(employee_id) AS row_count, count(DISTINCT employee_id) AS employees,
       sum(salary)::DECIMAL(20, 2) AS salary_sum, count(*) FILTER (inactive) AS inactive_rows,
       max(arrival) AS last_ingestion_ts
FROM unnest(['staging', 'forward_filled', 'history', 'current_state']) AS t(model) LEFT JOIN all_rows USING (model)
GROUP BY model
"""


def changed_employee_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees each mart would need to recompute, given a different last run time per mart.

    Only each employee's latest ingestion time matters, and deduplication does not change it,
    so the valid raw rows are used in place of staging and the marts.
    """
    last_runs = {HISTORY: datetime(2025, 6, 1), CURRENT_STATE: datetime(2025, 6, 24)}
    events = inputs.open_raw_log(spark, data_dir).read().where(is_usable())
    changed_keys_per_mart = [
        changed_keys(
            events,
            filter_by_ingestion_time(events, until=last_run).withColumnRenamed(
                INGESTION_TIME, STAGED_INGESTION_TIME
            ),
        ).select(F.lit(mart.name).alias("mart"), "*")
        for mart, last_run in last_runs.items()
    ]
    return reduce(DataFrame.union, changed_keys_per_mart)


CHANGED_EMPLOYEES_SQL = f"""
SELECT mart, employee_id, max(ingestion_ts) AS staged_ingestion_ts,
       max(ingestion_ts) FILTER (ingestion_ts <= last_run) AS mart_ingestion_ts
FROM (SELECT *, unnest(['history', 'current_state']) AS mart,
             unnest([TIMESTAMP '2025-06-01', TIMESTAMP '2025-06-24']) AS last_run FROM {VALID_EVENTS_SQL})
GROUP BY mart, employee_id
HAVING staged_ingestion_ts > coalesce(mart_ingestion_ts, TIMESTAMP '1900-01-01')
"""


def _build_migrated_warehouse(
    spark: SparkSession, data_dir: str, *marts: Mart
) -> Warehouse:
    """Build a warehouse from the old feed, then run one incremental refresh from the feed with the new schema."""
    new_feed = inputs.open_raw_log_v2(spark, data_dir)
    warehouse = Warehouse(
        spark, _build_warehouse(spark, data_dir, *marts).location, new_feed.log, marts
    )
    refresh(warehouse, new_feed)
    return warehouse


def staging_schema_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging table after merging a feed with added, dropped and widened columns."""
    return _build_migrated_warehouse(spark, data_dir).staging.read()


def history_schema_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history after propagating the feed's schema change to both marts."""
    return _build_migrated_warehouse(
        spark, data_dir, HISTORY, CURRENT_STATE
    ).history.read()


_COMBINED_FEEDS_SQL = f"""(
    SELECT * EXCLUDE (department) FROM ({staged_sql("raw_employee_events")})
    UNION ALL BY NAME
    SELECT * FROM employee_events_v2
    WHERE ingestion_ts > (SELECT coalesce(max(ingestion_ts), TIMESTAMP '-infinity') FROM {VALID_EVENTS_SQL}))"""

SYNCED_STAGING_SQL = f"WITH {models_sql(_COMBINED_FEEDS_SQL, EMPLOYEES_V2.attributes)} SELECT * FROM staging"

SYNCED_HISTORY_SQL = f"WITH {models_sql(_COMBINED_FEEDS_SQL, EMPLOYEES_V2.attributes)} SELECT * FROM history"
