"""Tests for how many table scans the jobs run and how much data they read."""

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from rosterline import HISTORY, Partitioning, RawLog, Warehouse, refresh
from rosterline.plans.maintenance import relayout
from rosterline.plans.refresh import update_staging
from rosterline.sources.layout import Layout
from tests import brute_force
from tests.brute_force import assert_warehouse_matches_log
from tests.support import (
    parse_ts,
    make_event,
    plan,
    rows,
    session_settings,
    list_parquet_files,
    write_parquet,
)

# All employees and events are synthetic test data.
CUTOFF = parse_ts("2025-01-01")
STORED_EVENTS = [
    make_event(key, f"2024-0{month}-01", "Ada", salary=month)
    for key in range(20)
    for month in (1, 2, 3)
]
EDGE_CASE_LOAD = [
    *[make_event(1, "2024-03-15", "Bea", arrival="2025-02-01")] * 2,
    make_event(2, "2024-03-01", operation=None, arrival="2025-02-01"),
    make_event(99, "2024-03-02", "", operation="DELETE", arrival="2025-02-02"),
    make_event(None, "2024-03-01", arrival="2025-02-02"),
    make_event(3, None, arrival="2025-02-03"),
]


@pytest.fixture
def jobs(spark, monkeypatch):
    """Capture the query plan of each write, count and collect."""
    query_plans = []
    dataframe_cls = type(spark.range(0))

    def spy_on_action(cls, method_name, get_df):
        action = getattr(cls, method_name)

        def wrapper(self, *args):
            query_plans.append(plan(get_df(self)))
            return action(self, *args)

        monkeypatch.setattr(cls, method_name, wrapper)

    spy_on_action(DataFrameWriter, "parquet", lambda writer: writer._df)
    spy_on_action(dataframe_cls, "count", lambda df: df)
    spy_on_action(dataframe_cls, "collect", lambda df: df)
    # Run steps sequentially because plans are captured from stdout, which threads would share.
    # The patch target must match the name under which these modules import side_by_side.
    for module in ("refresh", "warehouse", "maintenance"):
        monkeypatch.setattr(
            f"rosterline.plans.{module}.side_by_side",
            lambda _, *steps: [step() for step in steps],
        )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield query_plans


@pytest.fixture
def outside_log(spark, tmp_path):
    """Return a raw log written by an external tool."""
    write_parquet(tmp_path / "feed.parquet", STORED_EVENTS + EDGE_CASE_LOAD)
    return RawLog(spark, str(tmp_path / "feed.parquet"))


def count_file_scans(jobs, table):
    return sum(
        "FileScan" in line and table.path in line
        for query_plan in jobs
        for line in query_plan.splitlines()
    )


def test_refresh_scans_external_log_once_for_edge_case_or_empty_load(
    outside_log, warehouse, jobs
):
    refresh(warehouse, outside_log, until=CUTOFF)
    jobs.clear()
    assert refresh(warehouse, outside_log) == {"history": 3, "current_state": 3}
    assert count_file_scans(jobs, outside_log.table) == 1

    files = list_parquet_files(warehouse.location)
    jobs.clear()
    assert refresh(warehouse, outside_log) == {"history": 0, "current_state": 0}
    assert refresh(warehouse, outside_log, until=CUTOFF) == {
        "history": 0,
        "current_state": 0,
    }
    assert count_file_scans(jobs, outside_log.table) == 2
    assert list_parquet_files(warehouse.location) == files
    assert_warehouse_matches_log(warehouse, STORED_EVENTS + EDGE_CASE_LOAD)


def test_backlog_covering_most_of_log_is_not_materialized(
    outside_log, warehouse, jobs, monkeypatch
):
    update_staging(warehouse, outside_log, until=CUTOFF)
    monkeypatch.setattr(outside_log, "size", lambda: 100 * warehouse.staging.size())
    jobs.clear()
    update_staging(warehouse, outside_log)
    (merge_plan,) = [query_plan for query_plan in jobs if "row_number" in query_plan]
    assert count_file_scans([merge_plan], outside_log.table)


def count_staging_key_scans(jobs, warehouse):
    """Return the staging scans that read only ``employee_id`` and ``ingestion_ts``."""
    read_schema = "ReadSchema: struct<employee_id:bigint,ingestion_ts:timestamp_ntz>"
    return [
        line
        for query_plan in jobs
        for line in query_plan.splitlines()
        if warehouse.staging.path in line and read_schema in line
    ]


def test_marts_share_one_scan_of_merged_partitions_after_relayout(
    spark, outside_log, warehouse, jobs
):
    refresh(warehouse, outside_log, until=CUTOFF)
    relayout(warehouse, Partitioning(buckets=3))
    jobs.clear()
    assert refresh(Warehouse(spark, warehouse.location), outside_log) == {
        "history": 3,
        "current_state": 3,
    }
    (key_scan,) = count_staging_key_scans(jobs, warehouse)
    assert "2024-03" in key_scan.partition("PartitionFilters")[2]
    assert_warehouse_matches_log(warehouse, STORED_EVENTS + EDGE_CASE_LOAD)


def test_lagging_marts_catch_up_after_relayout(outside_log, warehouse):
    refresh(warehouse, outside_log, until=CUTOFF)
    update_staging(warehouse, outside_log, until=parse_ts("2025-02-01"))
    relayout(warehouse, Partitioning(buckets=3))
    assert refresh(warehouse, outside_log) == {"history": 3, "current_state": 3}
    assert_warehouse_matches_log(warehouse, STORED_EVENTS + EDGE_CASE_LOAD)


@pytest.mark.parametrize("was_stopped, counted_twice", [(False, 1), (True, 0)])
def test_history_merge_estimates_size_without_extra_scan(
    spark, outside_log, tmp_path, jobs, monkeypatch, was_stopped, counted_twice
):
    estimated_sizes, original_share = {}, Layout.share

    def share_spy(layout, key, sizes, slices):
        estimated_sizes[layout] = sizes
        return original_share(layout, key, sizes, slices)

    monkeypatch.setattr(Layout, "share", share_spy)
    warehouse = Warehouse(spark, str(tmp_path / "tables"), marts=(HISTORY,))
    refresh(warehouse, outside_log, until=CUTOFF)
    watermark = update_staging(warehouse, outside_log)
    jobs.clear()
    assert warehouse.catch_up_mart(HISTORY, None if was_stopped else watermark) == 3
    assert count_file_scans(jobs, warehouse.staging) == 2

    layout = warehouse.history.layout()
    actual_sizes = layout.sizes(
        warehouse.history.read().where("employee_id IN (1, 2, 99)")
    )
    assert estimated_sizes[layout] >= actual_sizes
    assert estimated_sizes[layout].total() == actual_sizes.total() + counted_twice
    assert rows(warehouse.history.read()) == Counter(
        brute_force.history(STORED_EVENTS + EDGE_CASE_LOAD)
    )
