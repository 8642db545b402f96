"""Tests for load rollback, purging deleted entities, period backfill, relayout and table verification."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rosterline import Partitioning, Warehouse, refresh
from rosterline.plans.maintenance import (
    backfill_periods,
    purge_deleted_entities,
    relayout,
    roll_back_loads,
    verify,
)
from rosterline.schemas import IMPORTED_PERIODS
from tests import odd_data
from tests.brute_force import assert_warehouse_matches_log
from tests.support import (
    Stopped,
    parse_ts,
    make_event,
    make_df,
    rows,
    stop,
    list_parquet_files,
)


def test_interrupted_rollback_completes_on_retry_and_keeps_pending_loads(
    spark, raw, warehouse, monkeypatch
):
    start = parse_ts("2024-03-01")
    end = parse_ts("2025-01-01")
    staged_until = parse_ts("2025-06-01")
    log = [
        *odd_data.generate_raw_events(21),
        make_event(500, "2019-01-01", "only in a bad load", arrival="2024-03-01"),
    ]
    remaining = [row for row in log if not start <= row.arrival < end]
    raw.create(make_df(spark, log))
    refresh(warehouse, raw, until=staged_until)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(warehouse.history, "_commit", stop)
        roll_back_loads(warehouse, raw, start, end)

    assert roll_back_loads(warehouse, raw, start, end) > 0
    files_before = list_parquet_files(warehouse.location)
    assert roll_back_loads(warehouse, raw, start, end) == 0
    assert list_parquet_files(warehouse.location) == files_before
    assert rows(raw.read()) == Counter(remaining)
    assert_warehouse_matches_log(
        warehouse, [row for row in remaining if row.arrival <= staged_until]
    )


def test_rollback_changes_nothing_if_table_is_missing(spark, raw, warehouse):
    raw.create(make_df(spark, [make_event(1, "2024-01-01")]))
    with pytest.raises(FileNotFoundError, match="staging"):
        roll_back_loads(warehouse, raw, parse_ts("2020-01-01"), parse_ts("2030-01-01"))
    assert raw.read().count() == 1


def test_interrupted_purge_completes_on_retry_and_removes_rows_from_disk(
    spark, raw, warehouse, tmp_path, monkeypatch
):
    expired = [
        make_event(1, "2023-01-01", "Ada"),
        make_event(1, "2023-06-01", operation="DELETE"),
        make_event(1, None, "Ada"),
    ]
    retained = [
        make_event(2, "2024-01-01", operation="delete"),
        make_event(3, "2023-06-01", operation=None),
        make_event(4, "2023-06-01", operation="delete"),
        make_event(4, "2023-07-01", "back, but not yet staged", arrival="2025-02-01"),
        make_event(None, "2023-06-01", operation="delete"),
    ]
    raw.create(make_df(spark, expired + retained))
    refresh(warehouse, raw, until=parse_ts("2025-01-01"))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(raw.table, "_overwrite", stop)
        purge_deleted_entities(warehouse, raw, parse_ts("2024-01-01"))

    assert purge_deleted_entities(warehouse, raw, parse_ts("2024-01-01")) == 1
    assert_warehouse_matches_log(warehouse, retained)
    assert rows(raw.read()) == Counter(retained)
    for path in list_parquet_files(str(tmp_path)):
        assert 1 not in pq.ParquetFile(path).read()["employee_id"].to_pylist()


def test_backfill_truncates_overlaps_fills_gaps_and_is_idempotent(
    spark, raw, warehouse
):
    def make_period(key, name, start, end, active=True):
        return key, name, None, None, active, parse_ts(start), parse_ts(end)

    periods = [
        make_period(1, "overlaps the next", "2020-01-01", "2020-03-01"),
        make_period(1, "loses to a stated end", "2020-02-01", None),
        make_period(1, "leaves a gap", "2020-02-01", "2020-04-01", active=None),
        make_period(1, "inactive", "2020-05-01", "2020-06-01", active=False),
        make_period(2, "reversed", "2020-02-01", "2020-01-01"),
        make_period(None, "rejected", "2020-01-01", None),
        make_period(3, "rejected", None, None),
    ]
    expected_events = [
        make_event(1, "2020-01-01", "overlaps the next", operation="create"),
        make_event(1, "2020-02-01", "leaves a gap"),
        make_event(1, "2020-04-01", operation="delete"),
        make_event(1, "2020-05-01", "inactive", operation="delete"),
        make_event(2, "2020-02-01", "reversed", operation="create"),
    ]
    raw.create()
    for _ in range(2):
        events_df = backfill_periods(
            warehouse,
            raw,
            make_df(spark, periods, IMPORTED_PERIODS),
            "old",
            parse_ts("2025-01-01"),
        )
    assert rows(events_df) == Counter(row[:-1] for row in expected_events)
    assert rows(warehouse.rejected_periods.read()) == Counter(periods[-2:])
    assert_warehouse_matches_log(warehouse, expected_events)


def test_interrupted_relayout_loses_no_data_and_later_runs_use_new_layout(
    spark, raw, warehouse, monkeypatch
):
    log = odd_data.generate_raw_events(22)
    cutoff = parse_ts("2025-03-10")
    new_partitioning = Partitioning("year", buckets=3)
    raw.create(make_df(spark, log))
    refresh(warehouse, raw, until=cutoff)
    old_files = {
        path
        for path in list_parquet_files(warehouse.location)
        if "quarantine" not in path.parts
    }
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(warehouse.history, "_overwrite", stop)
        relayout(warehouse, new_partitioning)
    assert_warehouse_matches_log(
        warehouse, [row for row in log if row.arrival <= cutoff]
    )
    relayout(warehouse, new_partitioning)
    assert not old_files & list_parquet_files(warehouse.location)
    assert len(list_parquet_files(warehouse.history.path)) == 3

    reopened = Warehouse(spark, warehouse.location)
    assert refresh(reopened, raw, until=cutoff) == {"history": 0, "current_state": 0}
    refresh(reopened, raw)
    assert_warehouse_matches_log(reopened, log)
    assert reopened.partitioning == new_partitioning
    assert {
        len(path.parent.name) for path in list_parquet_files(reopened.staging.path)
    } == {len("part=2024")}
    assert rows(reopened.history.read_key(102)) == rows(
        reopened.history.read().where("employee_id = 102")
    )


def test_verify_detects_missing_period_and_ignores_pending_loads(spark, raw, warehouse):
    log = [make_event(1, f"2024-0{month}-01", salary=month) for month in (1, 2, 3)]
    raw.create(
        make_df(spark, [*log, make_event(2, "2024-01-01", arrival="2025-02-01")])
    )
    refresh(warehouse, raw, until=parse_ts("2025-01-01"))
    warehouse.history.delete_where(F.col("salary") == 2)
    failure_counts = {
        (row.model, row.test): row.failures for row in verify(warehouse, raw).failed
    }
    assert failure_counts == {
        ("history", "same_rows"): 1,
        ("history", "unbroken_periods"): 1,
    }
