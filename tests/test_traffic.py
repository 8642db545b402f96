"""Tests for the number of shuffles and writes that each job performs."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from rosterline import Partitioning, Questions, RawLog, Warehouse, refresh, run
from rosterline.learning.identity import link_ids
from rosterline.operators.history import build_current_state, changed_keys
from rosterline.operators.skew import MAX_BROADCAST_KEYS_SETTING, KeySet, rows_per_slice
from rosterline.operators.staging import winning_versions
from rosterline.plans.maintenance import (
    backfill_periods,
    load_late_events,
    purge_deleted_entities,
)
from rosterline.schemas import EMPLOYEES_V2, IMPORTED_PERIODS
from rosterline.sources.splits import MAX_SPLIT_BYTES, SPLIT_SETTING, small_splits
from rosterline.streaming.marts import EDIT_SESSIONS
from tests import odd_data
from tests.brute_force import assert_warehouse_matches_log
from tests.support import (
    Stopped,
    parse_ts,
    make_event,
    make_df,
    plan,
    rows,
    session_settings,
    stop,
    list_parquet_files,
)

LOG = [
    make_event(key, f"2024-0{month}-01", "Ada", arrival=f"2025-0{month}-01")
    for key in range(60)
    for month in (1, 2)
]


@pytest.fixture
def writes(monkeypatch):
    """Record the output path and query plan of each Parquet write."""
    recorded_writes = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path):
        recorded_writes.append((path, plan(writer._df)))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return recorded_writes


def count_shuffles(writes, table):
    """Count the shuffles in each write to a table, excluding ID bitmap aggregations because they move no table rows."""
    plans = [query_plan for path, query_plan in writes if path.startswith(table.path)]
    return [
        query_plan.count("Exchange hashpartitioning")
        - query_plan.count("partial_bit_or")
        for query_plan in plans
    ]


@pytest.mark.parametrize("by_key", [False, True])
def test_staging_and_history_are_computed_and_partitioned_in_one_shuffle(
    spark, raw, tmp_path, writes, by_key
):
    warehouse = Warehouse(
        spark, str(tmp_path / "tables"), partitioning=Partitioning("year", 2, by_key)
    )
    events = odd_data.generate_raw_events(41, 200)
    raw.create(make_df(spark, events))
    for until in (parse_ts("2025-03-10"), None):
        refresh(warehouse, raw, until=until)
    assert count_shuffles(writes, warehouse.staging) == [1, 1, 0]
    assert count_shuffles(writes, warehouse.history) == [1, 1]
    assert_warehouse_matches_log(warehouse, events)


def test_large_partition_is_written_by_multiple_tasks(spark, warehouse, monkeypatch):
    monkeypatch.setattr("rosterline.sources.layout.ROWS_PER_SHARE", 10)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        warehouse.merge_into_staging(make_df(spark, LOG * 2))
    assert (
        min(
            Counter(
                path.parent for path in list_parquet_files(warehouse.staging.path)
            ).values()
        )
        >= 3
    )
    assert rows(warehouse.staging.read()) == Counter(LOG)


def test_merge_above_broadcast_limit_avoids_shuffling_most_existing_rows(
    spark, warehouse
):
    corrections = [row._replace(name="Bea") for row in LOG[:20]]
    candidate_counts = []

    def resolve(versions_df):
        candidate_counts.append(versions_df.count())
        return winning_versions(versions_df)

    warehouse.merge_into_staging(make_df(spark, LOG))
    with session_settings(spark, {MAX_BROADCAST_KEYS_SETTING: "8"}):
        warehouse.staging.merge_resolving(
            make_df(spark, corrections),
            [warehouse.log.key, warehouse.log.time],
            resolve,
        )
    assert 40 <= sum(candidate_counts) < 50
    assert rows(warehouse.staging.read()) == Counter(corrections + LOG[20:])


def test_merge_with_schema_change_writes_no_intermediate_history_copy(
    spark, raw, warehouse, writes
):
    raw.create(make_df(spark, LOG))
    refresh(warehouse, raw, until=parse_ts("2025-01-01"))
    writes.clear()
    refresh(
        Warehouse(spark, warehouse.location, EMPLOYEES_V2),
        RawLog(spark, raw.table.path, EMPLOYEES_V2),
    )
    assert [path for path, query_plan in writes if "lead(" in query_plan] == [
        f"{warehouse.history.path}/data"
    ]
    assert rows(warehouse.history.read(), *EMPLOYEES_V2.attributes) == {
        ("Ada", None, None, None): len(LOG)
    }


def test_sessions_are_not_recomputed_for_partitioned_write(spark, tmp_path, writes):
    warehouse = Warehouse(spark, str(tmp_path / "tables"), marts=(EDIT_SESSIONS,))
    warehouse.merge_into_staging(
        make_df(
            spark,
            [make_event(1, "2024-01-01 09:00"), make_event(1, "2024-01-01 09:30")],
        )
    )
    warehouse.rebuild_mart(EDIT_SESSIONS)
    assert "Window" not in writes[-1][1]
    assert rows(warehouse.marts[EDIT_SESSIONS].read(), "event_count") == {(2,): 1}


def test_link_ids_prefilters_match_keys_and_aggregates_in_one_shuffle(spark, writes):
    events = [
        make_event(1, "2020-01-01", "Ann Lee", "Sales", "10", "create"),
        make_event(1, "2021-01-01", operation="delete"),
        make_event(2, "2021-02-01", "Ann Lee", "Sales", "10", "create"),
    ]
    with session_settings(spark, {MAX_BROADCAST_KEYS_SETTING: "4"}):
        assert rows(link_ids(make_df(spark, events)), "earlier_id", "employee_id") == {
            (1, 2): 1
        }
    (aggregation_plan,) = [
        query_plan
        for _, query_plan in writes
        if "partial_min(employee_id" in query_plan
    ]
    _, shuffle_input_plan = aggregation_plan.split("Exchange hashpartitioning")
    assert "LeftSemi" in shuffle_input_plan


@pytest.mark.parametrize("limit, shuffled", [(10, False), (2, True)])
def test_large_key_set_filters_exactly_and_avoids_shuffle_when_bitmap_fits(
    spark, limit, shuffled
):
    selected_ids = [(key,) for key in (*range(-70, 70, 3), 2**63 - 1, -(2**63), 2**32)]
    other_ids = [(key,) for key in (*range(-69, 70, 3), 2**63 - 2, 2**32 + 2, None)]
    df = make_df(spark, (selected_ids + other_ids) * 2, "id long")
    settings = {
        MAX_BROADCAST_KEYS_SETTING: str(limit),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        keys = KeySet(make_df(spark, [*selected_ids, (None,)], "id long"))
        assert ("SortMergeJoin" in plan(keys.others(df))) == shuffled
        assert rows(keys.matching(df)) == Counter(selected_ids * 2)
        assert rows(keys.others(df)) == Counter(other_ids * 2)


def test_built_and_merged_partitions_use_zstd_compression(spark, warehouse):
    for batch in (LOG, LOG[:1]):
        warehouse.merge_into_staging(make_df(spark, batch))
    files = list_parquet_files(warehouse.staging.path)
    assert {
        pq.read_metadata(path).row_group(0).column(0).compression for path in files
    } == {"ZSTD"}


def test_compaction_shuffles_only_when_files_need_merging(spark, warehouse, writes):
    staging = warehouse.staging
    for batch in (LOG[1:], LOG[:1]):
        warehouse.merge_into_staging(make_df(spark, batch))
    for expected in ([1, 0], [0, 0]):
        files_before = list_parquet_files(staging.path)
        writes.clear()
        staging.relayout(staging.layout())
        assert count_shuffles(writes, staging) == expected
        assert (
            len(list_parquet_files(staging.path))
            == len(list_parquet_files(staging.path) - files_before)
            == 2
        )
    assert rows(staging.read()) == Counter(LOG)


def test_current_state_uses_numeric_sort_key_with_null_times_last(spark):
    times = [
        "1900-01-01",
        "2024-01-01",
        "2024-01-01 00:00:00.000001",
        "9999-12-31 23:59:59.999999",
        None,
    ]
    events = [
        make_event(key, times[index], str(index))
        for key in range(len(times))
        for index in range(key + 1)
    ]
    current_df = build_current_state(make_df(spark, events))
    assert "struct(" not in plan(current_df, "extended")
    assert rows(current_df, "employee_id", "full_name") == Counter(
        (key, str(key)) for key in range(len(times))
    )


def test_backfill_returns_events_without_recomputing_them(spark, raw, warehouse):
    raw.create()
    periods_df = make_df(
        spark,
        [(1, "Ada", None, None, True, parse_ts("2020-01-01"), None)],
        IMPORTED_PERIODS,
    )
    events_df = backfill_periods(
        warehouse, raw, periods_df, "old", parse_ts("2025-01-01")
    )
    assert "Exchange" not in plan(events_df)
    assert rows(events_df) == {
        make_event(1, "2020-01-01", "Ada", operation="create")[:-1]: 1
    }


def test_history_merge_does_not_copy_staged_events(spark, raw, warehouse, writes):
    raw.create(make_df(spark, LOG))
    refresh(warehouse, raw, until=parse_ts("2025-01-01"))
    writes.clear()
    refresh(warehouse, raw)
    assert not [
        path
        for path, query_plan in writes
        if "full_name" in query_plan and not path.startswith(warehouse.location)
    ]
    assert_warehouse_matches_log(warehouse, LOG)


def test_delete_writes_mart_once_when_no_bucket_is_emptied(
    spark, raw, tmp_path, writes
):
    warehouse = Warehouse(
        spark, str(tmp_path / "tables"), partitioning=Partitioning(buckets=2)
    )
    raw.create(make_df(spark, LOG))
    refresh(warehouse, raw)
    writes.clear()
    warehouse.history.delete_keys(KeySet(spark.range(10).toDF("employee_id")))
    assert count_shuffles(writes, warehouse.history) == [0]
    assert rows(warehouse.history.read(), "employee_id") == {
        (key,): 2 for key in range(10, 60)
    }
    warehouse.history.delete_keys(KeySet(spark.range(59).toDF("employee_id")))
    assert rows(warehouse.history.read(), "employee_id") == {(59,): 2}


@pytest.fixture
def ids_too_many_to_list(spark):
    with session_settings(
        spark,
        {MAX_BROADCAST_KEYS_SETTING: "4", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield


def test_run_refreshes_views_and_shuffles_only_changed_periods(
    spark, raw, warehouse, writes, ids_too_many_to_list
):
    raw.create(make_df(spark, LOG))
    refresh(warehouse, raw, until=parse_ts("2025-01-01"))
    run(spark, raw.table.path, warehouse.location)
    assert count_shuffles(writes, warehouse.history) == [1, 1]
    assert rows(spark.table("history"), "employee_id", "valid_from") == Counter(
        (row.key, row.time) for row in LOG
    )


def test_bulk_late_event_load_shuffles_only_affected_employees(
    spark, raw, warehouse, writes, ids_too_many_to_list
):
    raw.create(make_df(spark, LOG))
    refresh(warehouse, raw)
    writes.clear()
    late_events_df = make_df(
        spark,
        [make_event(key, "2024-01-15") for key in range(10)],
        raw.log.batch_schema,
    )
    changes_df = load_late_events(
        warehouse, raw, late_events_df, parse_ts("2025-03-01")
    )
    assert (
        count_shuffles(writes, warehouse.staging),
        count_shuffles(writes, warehouse.history),
    ) == ([1, 0], [1])
    assert rows(changes_df, "change_type") == {("inserted",): 10, ("updated",): 10}


def test_bulk_purge_of_deleted_employees_does_not_shuffle_tables(
    spark, raw, warehouse, writes, ids_too_many_to_list
):
    raw.create(
        make_df(
            spark,
            [
                *LOG,
                *(
                    make_event(key, "2024-03-01", operation="delete")
                    for key in range(10)
                ),
            ],
        )
    )
    refresh(warehouse, raw)
    writes.clear()
    assert purge_deleted_entities(warehouse, raw, parse_ts("2024-04-01")) == 10
    for table in (raw.table, warehouse.staging, *warehouse.marts.values()):
        assert set(count_shuffles(writes, table)) == {0}
    assert_warehouse_matches_log(warehouse, LOG[20:])


def test_large_table_write_produces_one_file_per_task(
    spark, raw, tmp_path, writes, monkeypatch, as_if_large
):
    monkeypatch.setattr("rosterline.sources.layout.ROWS_PER_SHARE", 40)
    warehouse = Warehouse(
        spark, str(tmp_path / "tables"), partitioning=Partitioning("year", 3)
    )
    events = odd_data.generate_raw_events(42, 300)
    raw.create(make_df(spark, events))
    refresh(warehouse, raw)
    for table in (warehouse.staging, warehouse.history):
        files = list_parquet_files(table.path)
        task_ids = {path.name.split("-")[1] for path in files}
        assert len(task_ids) == len(files) > len({path.parent for path in files})
    plans = [
        query_plan
        for path, query_plan in writes
        if path.startswith((warehouse.staging.path, warehouse.history.path))
    ]
    assert [
        query_plan.partition("BroadcastExchange")[0].count("Exchange")
        for query_plan in plans
    ] == [1, 1]
    assert_warehouse_matches_log(warehouse, events)


def test_rows_per_slice_is_capped_for_large_tables(spark):
    assert rows_per_slice(spark, 10**8) == rows_per_slice(spark, 10**10)


@pytest.mark.parametrize("limit", [100, 2])
def test_name_lookup_views_shuffle_only_periods_of_matching_employees(
    spark, raw, warehouse, limit
):
    raw.create(
        make_df(spark, [row._replace(name=f"name {row.key // 2}") for row in LOG])
    )
    names_df = make_df(
        spark,
        [("name 0",), ("name 1",), ("name 1",), ("nobody",), (None,)],
        "full_name string",
    )
    settings = {
        MAX_BROADCAST_KEYS_SETTING: str(limit),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        query_params = Questions(
            1, names_df, parse_ts("2024-03-01"), parse_ts("2024-03-01")
        )
        run(spark, raw.table.path, warehouse.location, questions=query_params)
        for view_name, period_count in {
            "salary_history_by_name": 2,
            "first_state_by_name": 1,
        }.items():
            view_df = spark.table(view_name)
            assert "SortMergeJoin [employee_id" not in plan(view_df)
            assert all(warehouse.location in path for path in view_df.inputFiles())
            assert rows(view_df, "employee_id") == {
                (key,): period_count for key in range(4)
            }


def test_change_detection_compares_only_late_events_when_marts_are_up_to_date(
    spark, raw, warehouse, monkeypatch
):
    compared_counts = []

    def spy_changed_keys(staged_df, mart_df, log):
        compared_counts.append(staged_df.count())
        return changed_keys(staged_df, mart_df, log)

    monkeypatch.setattr("rosterline.plans.warehouse.changed_keys", spy_changed_keys)
    raw.create(make_df(spark, LOG))
    refresh(warehouse, raw)
    late_events = [
        make_event(key, "2024-01-15", "Bea", arrival="2025-03-01") for key in (1, 2, 99)
    ]
    load_late_events(
        warehouse,
        raw,
        make_df(spark, late_events, raw.log.batch_schema),
        parse_ts("2025-03-01"),
    )
    refresh(warehouse, raw)
    assert compared_counts == [3, 3, 0, 0]
    assert_warehouse_matches_log(warehouse, LOG + late_events)


def test_refresh_rechecks_older_events_after_out_of_band_table_change(
    spark, raw, warehouse
):
    raw.create(make_df(spark, LOG))
    refresh(warehouse, raw)
    warehouse.history.delete_keys(KeySet(spark.range(2).toDF("employee_id")))
    assert refresh(warehouse, raw) == {"history": 2, "current_state": 0}
    backdated_event = make_event(99, "2024-01-01", arrival="2024-06-01")
    warehouse.merge_into_staging(make_df(spark, [backdated_event]))
    assert refresh(warehouse, raw) == {"history": 1, "current_state": 1}
    assert_warehouse_matches_log(warehouse, [*LOG, backdated_event])


def test_late_event_does_not_trigger_compaction_of_full_size_files(
    spark, warehouse, monkeypatch
):
    for module in ("layout", "table"):
        monkeypatch.setattr(f"rosterline.sources.{module}.ROWS_PER_SHARE", 10)
    monkeypatch.setattr("rosterline.sources.table._SMALL_FILES_PER_PARTITION", 1)
    monkeypatch.setattr("rosterline.sources.table.parallelism", lambda _: 1)
    late_event = make_event(1, "2024-01-15", arrival="2025-03-01")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        for batch in (LOG, [late_event]):
            warehouse.merge_into_staging(make_df(spark, batch))
    assert len(list_parquet_files(f"{warehouse.staging.path}/data/part=2024-01")) > 1
    assert rows(warehouse.staging.read()) == Counter([*LOG, late_event])


def test_purge_limits_sort_input_size_per_task(spark, raw, warehouse, monkeypatch):
    months = [
        f"{year}-{month:02}-01" for year in (2022, 2023) for month in range(1, 13)
    ]
    retained_events = [make_event(1, month, arrival=month) for month in months]
    raw.create(
        make_df(
            spark,
            retained_events
            + [row._replace(key=2, operation="delete") for row in retained_events],
        )
    )
    refresh(warehouse, raw)
    # Spark adds a 4 MB open cost per file, so its default split size would pack all these tiny files into one task.
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(warehouse.staging, "_overwrite", stop)
            purge_deleted_entities(warehouse, raw, parse_ts("2024-01-01"))
    assert [
        pq.read_metadata(path).num_rows
        for path in list_parquet_files(f"{warehouse.staging.path}/redo")
    ] == [8, 8, 8]
    assert purge_deleted_entities(warehouse, raw, parse_ts("2024-01-01")) == 1
    assert rows(raw.read()) == Counter(retained_events)
    assert_warehouse_matches_log(warehouse, retained_events)


@pytest.mark.parametrize(
    "own, during",
    [(None, str(MAX_SPLIT_BYTES)), ("1g", str(MAX_SPLIT_BYTES)), ("1m", "1m")],
)
def test_small_splits_restores_session_split_size_on_outermost_exit_even_after_error(
    spark, own, during
):
    with session_settings(spark, {SPLIT_SETTING: own} if own else {}):
        with pytest.raises(Stopped), small_splits(spark):
            with small_splits(spark):
                assert spark.conf.get(SPLIT_SETTING) == during
            assert spark.conf.get(SPLIT_SETTING) == during
            stop()
        assert spark.conf.get(SPLIT_SETTING, None) == own
