"""Readers for the input tables in a data directory, and setup helpers shared across queries."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rosterline.functions.time import Months
from rosterline.operators.history import (
    current_state_of_log,
    history_of_log,
    history_timeline,
    plan_log_slices,
)
from rosterline.operators.timeline import Timeline
from rosterline.plans.refresh import refresh
from rosterline.plans.warehouse import (
    CURRENT_STATE,
    HISTORY,
    Mart,
    Partitioning,
    Warehouse,
)
from rosterline.schemas import EMPLOYEES_V2
from rosterline.session import side_by_side
from rosterline.sources.raw_log import RawLog
from rosterline.sources.scratch import Scratch
from rosterline.sources.table import ParquetTable

REPORTING_MONTHS = Months(date(2023, 1, 1), date(2025, 6, 30))
YEAR_END_2024 = datetime(2024, 12, 31, 23, 59, 59)


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def open_raw_log(spark: SparkSession, data_dir: str) -> RawLog:
    return RawLog(spark, f"{data_dir}/raw_employee_events.parquet")


def open_raw_log_v2(spark: SparkSession, data_dir: str) -> RawLog:
    """Open the raw log that uses the evolved (v2) source schema."""
    return RawLog(spark, f"{data_dir}/employee_events_v2.parquet", EMPLOYEES_V2)


def read_late_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/late_employee_events.parquet")


def get_next_load_time(raw_log: RawLog) -> datetime | None:
    """Return a deterministic ingestion time for the next load, or None (use the current time) if the log is empty."""
    last_ingestion_time = raw_log.last_arrival()
    return last_ingestion_time and last_ingestion_time + timedelta(hours=1)


def new_scratch_path(spark: SparkSession, name: str) -> str:
    return Scratch(spark).path(name)


def new_warehouse(
    spark: SparkSession, *marts: Mart, partitioning: Partitioning | None = None
) -> Warehouse:
    return Warehouse(
        spark,
        new_scratch_path(spark, "warehouse"),
        marts=marts,
        partitioning=partitioning,
    )


def installation(spark: SparkSession, data_dir: str) -> tuple[Warehouse, RawLog]:
    """Build a full warehouse and return it with a copy of the raw log that jobs can safely modify."""
    source_log = open_raw_log(spark, data_dir)
    warehouse = new_warehouse(spark, HISTORY, CURRENT_STATE)
    log_copy = RawLog(spark, new_scratch_path(spark, "raw"))
    side_by_side(
        spark,
        lambda: log_copy.create(source_log.read()),
        lambda: refresh(warehouse, source_log),
    )
    return warehouse, log_copy


def current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_state_of_log(open_raw_log(spark, data_dir).read())


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history_of_log(open_raw_log(spark, data_dir).read())


def build_history_timeline(spark: SparkSession, data_dir: str) -> Timeline:
    return history_timeline(open_raw_log(spark, data_dir).read())


def materialize_mart(spark: SparkSession, data_dir: str, mart: Mart) -> ParquetTable:
    """Build the history or current-state mart directly from the raw log and write it in its default layout."""
    raw_log = open_raw_log(spark, data_dir)
    build_mart = {HISTORY: history_of_log, CURRENT_STATE: current_state_of_log}[mart]
    slices = plan_log_slices(raw_log.read())
    table = ParquetTable(spark, new_scratch_path(spark, mart.name))
    table.replace(
        build_mart(raw_log.read(), raw_log.log, slices),
        mart.layout(raw_log.log, raw_log.size()),
        slices,
    )
    return table
