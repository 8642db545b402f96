"""Tests that the stored tables match a full build regardless of how runs are batched or interrupted."""

from collections import Counter
from pathlib import Path

import pytest

from rosterline import HISTORY, Questions, RawLog, Warehouse, open_views, refresh, run
from rosterline.plans.refresh import update_staging
from rosterline.quality.data_tests import not_null
from rosterline.schemas import EMPLOYEES_V2
from rosterline.streaming.marts import EDIT_SESSIONS
from tests import brute_force, odd_data
from tests.brute_force import assert_warehouse_matches_log
from tests.support import (
    Stopped,
    parse_ts,
    make_event,
    make_df,
    rows,
    stop,
    list_parquet_files,
    write_parquet,
)


def test_refresh_matches_full_build_on_edge_cases_and_no_op_run_writes_nothing(
    spark, raw, warehouse, as_if_large
):
    log = odd_data.generate_raw_events(11)
    raw.create(make_df(spark, log))
    assert refresh(warehouse, raw, until=parse_ts("2025-03-10")) == {
        "history": None,
        "current_state": None,
    }

    changed_count = len(
        {
            row.key
            for row in log
            if row.arrival > parse_ts("2025-03-10") and brute_force.is_valid_event(row)
        }
    )
    assert refresh(warehouse, raw) == {
        "history": changed_count,
        "current_state": changed_count,
    }
    assert_warehouse_matches_log(warehouse, log)

    files_before = list_parquet_files(warehouse.location)
    assert refresh(warehouse, raw) == {"history": 0, "current_state": 0}
    assert list_parquet_files(warehouse.location) == files_before


LOG = [
    make_event(1, "2024-01-01", "Ada", "Sales", "10", "create", arrival="2024-04-01"),
    make_event(1, "2024-03-01", salary="30", arrival="2024-04-01"),
    make_event(2, "2024-01-01", "Ben", arrival="2024-04-01"),
    make_event(1, "2024-02-01", department="Legal", arrival="2024-04-02"),
    make_event(1, "2024-03-01", arrival="2024-04-02"),
    make_event(None, "2024-03-01", arrival="2024-04-02"),
    make_event(3, None, arrival="2024-04-03"),
]


def test_run_interrupted_at_each_table_does_not_lose_or_duplicate_rows(
    spark, raw, warehouse, monkeypatch
):
    raw.create(make_df(spark, LOG))
    refresh(warehouse, raw, until=parse_ts("2024-04-01"))
    failure_points = [
        (warehouse.staging, "_commit"),
        (warehouse.staging, "_overwrite"),
        (warehouse.history, "_commit"),
        (warehouse.history, "_overwrite"),
    ]
    for table, method_name in failure_points:
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(table, method_name, stop)
            refresh(warehouse, raw)
    assert run(spark, raw.table.path, warehouse.location).tests.passed
    assert_warehouse_matches_log(warehouse, LOG)
    parquet_df = spark.read.parquet(f"{warehouse.history.path}/data").drop("part")
    assert rows(parquet_df) == Counter(brute_force.history(LOG))


def test_bucket_lost_during_interrupted_overwrite_is_recomputed(
    spark, raw, warehouse, tmp_path, monkeypatch
):
    def remove_partition_and_fail(content, whole_table):
        Path(warehouse.history.path, f"data/part={content.first().part}").rename(
            tmp_path / "swapped_out"
        )
        raise Stopped

    log = [
        *LOG,
        *(make_event(key, "2024-01-01", arrival="2024-04-01") for key in range(10, 90)),
    ]
    raw.create(make_df(spark, log))
    refresh(warehouse, raw, until=parse_ts("2024-04-01"))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(warehouse.history, "_overwrite", remove_partition_and_fail)
        refresh(warehouse, raw)
    assert warehouse.history.has_gaps()
    assert 1 < refresh(warehouse, raw)["history"] < 20
    assert not warehouse.history.has_gaps()
    assert_warehouse_matches_log(warehouse, log)


def test_later_run_with_default_arguments_updates_views_and_stored_failures(
    spark, raw, warehouse
):
    raw.create(
        make_df(
            spark,
            [
                *LOG,
                make_event(
                    2, "2024-05-01", salary="5", operation="D", arrival="2024-04-04"
                ),
            ],
        )
    )
    view_params = Questions(1, "Ada", parse_ts("2024-02-15"), parse_ts("2024-01-01"))
    suite = {"current_state": [not_null("salary")]}
    report = run(
        spark,
        raw.table.path,
        warehouse.location,
        until=parse_ts("2024-04-01"),
        questions=view_params,
        suite=suite,
    )
    assert [row.column_name for row in report.tests.failed] == ["salary"]
    assert rows(warehouse.test_failures.read()) == {
        ("current_state", "not_null", "salary", 2, 1): 1
    }
    assert rows(spark.table("employee_state_at_time"), "department") == {("Sales",): 1}

    run(spark, raw.table.path, warehouse.location)
    assert rows(warehouse.test_failures.read(), "model", "test_name") == {
        ("staging", "accepted_values"): 1
    }
    new_session = spark.newSession()
    assert len(open_views(new_session, warehouse.location)) == 11
    for session in (spark, new_session):
        assert rows(session.table("employee_state_at_time"), "department") == {
            ("Legal",): 1
        }


def test_each_mart_catches_up_from_its_own_watermark(spark, raw, warehouse):
    raw.create(make_df(spark, LOG))
    refresh(warehouse, raw, until=parse_ts("2024-04-01"))
    update_staging(warehouse, raw)
    assert warehouse.catch_up_mart(HISTORY) == 1
    assert refresh(warehouse, raw) == {"history": 0, "current_state": 1}
    assert_warehouse_matches_log(warehouse, LOG)


def test_empty_first_run_allows_later_loads_and_full_refresh_drops_removed_rows(
    spark, raw, warehouse
):
    raw.create()
    refresh(warehouse, raw)
    raw.create(make_df(spark, LOG))
    refresh(warehouse, raw)
    assert_warehouse_matches_log(warehouse, LOG)

    raw.create(make_df(spark, LOG[2:3]))
    refresh(warehouse, raw, "full")
    assert_warehouse_matches_log(warehouse, LOG[2:3])


def test_schema_change_propagates_to_marts_without_new_rows(
    spark, raw, warehouse, tmp_path
):
    raw.create(make_df(spark, LOG))
    refresh(warehouse, raw)
    write_parquet(tmp_path / "new_feed.parquet", [], EMPLOYEES_V2.schema)
    new_feed = RawLog(spark, str(tmp_path / "new_feed.parquet"), EMPLOYEES_V2)
    refresh(Warehouse(spark, warehouse.location, EMPLOYEES_V2), new_feed)
    current_df = warehouse.current_state.read()
    assert "department" not in current_df.columns
    assert rows(current_df, *EMPLOYEES_V2.attributes) == Counter(
        [("Ada", None, 10, None), ("Ben", None, None, None)]
    )


def test_refresh_deletes_stale_mart_rows_when_sessions_merge(spark, raw, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "sessions"), marts=(EDIT_SESSIONS,))
    two_sessions = [
        make_event(1, f"2024-01-01 {time}")
        for time in ("09:00", "09:30", "10:30", "10:40")
    ]
    raw.create(
        make_df(
            spark,
            [*two_sessions, make_event(1, "2024-01-01 10:00", arrival="2025-02-01")],
        )
    )
    refresh(warehouse, raw, until=parse_ts("2025-01-01"))
    refresh(warehouse, raw)
    assert rows(warehouse.marts[EDIT_SESSIONS].read(), "event_count") == {(5,): 1}


def test_refresh_rejects_unknown_mode(raw, warehouse):
    with pytest.raises(ValueError, match="incremental, full"):
        refresh(warehouse, raw, "fast")
