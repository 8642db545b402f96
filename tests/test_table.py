"""Tests for table merges, deletes and crash recovery."""

from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from rosterline.operators.skew import KeySet
from rosterline.sources.files import HadoopFileSystem
from rosterline.sources.layout import PARTITION_COLUMN, Layout
from rosterline.sources.scratch import CHECKPOINT_SETTING, Scratch
from rosterline.sources.table import DerivedTable, ParquetTable
from tests.support import (
    Stopped,
    parse_ts,
    make_df,
    plan,
    rows,
    session_settings,
    stop,
    list_parquet_files,
)

TABLE_SCHEMA = "id long, name string, pay decimal(6,2)"
STORED_ROWS = [(key, f"old {key}", key) for key in range(20)]


@pytest.fixture
def table(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "table"))
    table.replace(
        make_df(spark, STORED_ROWS, TABLE_SCHEMA), Layout.by_key("id", buckets=4)
    )
    return table


def test_merge_upserts_rows_including_nulls_and_skips_unaffected_buckets(spark, table):
    files_before = list_parquet_files(table.path)
    changes = [(0, None, None), (50, "new", 1)]
    table.merge(make_df(spark, changes, TABLE_SCHEMA), on=["id"])
    assert rows(table.read()) == Counter(changes + STORED_ROWS[1:])
    assert len(files_before & list_parquet_files(table.path)) >= 2


def test_merge_updates_only_specified_columns(spark, table):
    table.merge(
        make_df(spark, [(0, "new", 7), (50, "new", 8)], TABLE_SCHEMA),
        on=["id"],
        update_columns=["pay"],
    )
    assert rows(table.read()) == Counter(
        [(0, "old 0", 7), (50, "new", 8), *STORED_ROWS[1:]]
    )


@pytest.mark.parametrize(
    "source", [[(1, "a", 1), (1, "b", 2)], [(None, "a", 1)]], ids=["repeated", "null"]
)
def test_merge_rejects_duplicate_or_null_keys(spark, table, source):
    with pytest.raises(ValueError, match="null or repeated key"):
        table.merge(make_df(spark, source, TABLE_SCHEMA), on=["id"])
    assert rows(table.read()) == Counter(STORED_ROWS)


def test_merge_adds_drops_and_widens_columns_without_rewriting_other_buckets(
    spark, table
):
    files_before = list_parquet_files(table.path)
    widened_row = (0, Decimal("1234567.89"), 3)
    table.merge(
        make_df(spark, [widened_row], "id long, pay decimal(12,2), grade int"),
        on=["id"],
    )
    assert rows(table.read()) == Counter(
        [widened_row, *((key, pay, None) for key, _, pay in STORED_ROWS[1:])]
    )
    assert len(files_before & list_parquet_files(table.path)) == 3


def test_dropped_then_readded_column_is_null_for_existing_rows(spark, table):
    table.merge(make_df(spark, [(0, 1)], "id long, pay decimal(6,2)"), on=["id"])
    table.merge(make_df(spark, [(0, "back", 1)], TABLE_SCHEMA), on=["id"])
    assert rows(table.read(), "name") == {("back",): 1, (None,): 19}


def test_non_widening_type_change_casts_all_rows(spark, table):
    table.merge(
        make_df(spark, [(0, "new", "n/a")], "id long, name string, pay string"),
        on=["id"],
    )
    assert rows(table.read(), "pay") == Counter(
        [("n/a",), *((f"{pay}.00",) for pay in range(1, 20))]
    )


def test_delete_keys_physically_removes_rows_including_entire_buckets(spark, table):
    table.delete_keys(KeySet(spark.range(1, 20)))
    assert rows(table.read()) == Counter(STORED_ROWS[:1])
    assert (
        sum(pq.read_metadata(path).num_rows for path in list_parquet_files(table.path))
        == 1
    )


def test_delete_where_keeps_rows_with_null_predicate(table):
    table.delete_where(F.when(F.col("id") < 5, True))
    assert rows(table.read()) == Counter(STORED_ROWS[5:])


def test_crash_before_commit_leaves_table_unchanged(spark, table, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(HadoopFileSystem, "publish", stop)
        table.merge(make_df(spark, [(0, "lost", 0)], TABLE_SCHEMA), on=["id"])
    assert rows(table.read()) == Counter(STORED_ROWS)
    table.merge(make_df(spark, [(50, "new", 1)], TABLE_SCHEMA), on=["id"])
    assert rows(table.read()) == Counter([*STORED_ROWS, (50, "new", 1)])


def test_crash_during_overwrite_loses_no_data(spark, table, monkeypatch):
    original_overwrite = ParquetTable._overwrite

    def fail_after_partial_overwrite(self, df, whole_table):
        original_overwrite(self, df.where("id = 0"), whole_table)
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(ParquetTable, "_overwrite", fail_after_partial_overwrite)
        table.merge(make_df(spark, [(0, "new", 0)], TABLE_SCHEMA), on=["id"])
    merged_rows = [(0, "new", 0), *STORED_ROWS[1:]]
    data_path = f"{table.path}/data"
    assert spark.read.parquet(data_path).count() < len(merged_rows)
    assert rows(table.read()) == Counter(merged_rows)
    assert [table.read_key(row[0]).first() for row in merged_rows] == merged_rows

    table.merge(make_df(spark, [(50, "next", 1)], TABLE_SCHEMA), on=["id"])
    assert rows(spark.read.parquet(data_path).drop(PARTITION_COLUMN)) == Counter(
        [*merged_rows, (50, "next", 1)]
    )


def test_derived_table_writes_once_and_shuffles_only_changed_rows(
    spark, table, monkeypatch
):
    derived_table = DerivedTable(spark, table.path)
    write_plans = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, path):
        write_plans.append(plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    derived_table.replace_keys(
        KeySet(spark.range(1)),
        make_df(spark, [(0, "new", 0)], TABLE_SCHEMA),
        deletes=False,
    )
    (query_plan,) = write_plans
    post_shuffle_plan, _, shuffle_input_plan = query_plan.partition(
        "Exchange hashpartitioning"
    )
    assert "FileScan" in post_shuffle_plan and "FileScan" not in shuffle_input_plan
    assert rows(derived_table.read()) == Counter([(0, "new", 0), *STORED_ROWS[1:]])


def test_merge_compacts_accumulated_small_files(spark, table, monkeypatch):
    monkeypatch.setattr("rosterline.sources.table._SMALL_FILES_PER_PARTITION", 0)
    monkeypatch.setattr("rosterline.sources.table.parallelism", lambda _: 6)
    file_counts = []
    for start in (100, 200):
        table.merge(
            make_df(
                spark,
                [(key, "new", 1) for key in range(start, start + 40)],
                TABLE_SCHEMA,
            ),
            on=["id"],
        )
        file_counts.append(len(list_parquet_files(table.path)))
    assert file_counts == [8, 4]
    assert table.read().count() == 100


def test_key_and_time_range_reads_prune_partitions(spark, table, tmp_path):
    times = [
        (parse_ts(text),)
        for text in (
            "2024-01-31 23:59:59.999999",
            "2024-02-01",
            "2024-02-29",
            "2024-03-01",
            None,
        )
    ]
    time_table = ParquetTable(spark, str(tmp_path / "by_time"))
    time_table.replace(
        make_df(spark, times, "time timestamp_ntz"), Layout.by_time("time", ["time"])
    )
    for path in list_parquet_files(str(tmp_path)):
        if not {7, parse_ts("2024-02-01")} & set(
            pq.ParquetFile(path).read().column(0).to_pylist()
        ):
            # Corrupt this file to verify partition pruning: opening it would fail the read.
            path.write_bytes(b"not parquet")
    assert (
        rows(table.read_key(7))
        == rows(table.read_keys(KeySet(spark.range(7, 8))))
        == Counter([STORED_ROWS[7]])
    )
    assert rows(
        time_table.read_range(parse_ts("2024-02-01"), parse_ts("2024-03-01"))
    ) == Counter(times[1:3])


def test_hot_key_is_written_by_multiple_tasks(spark, tmp_path, as_if_large):
    table = ParquetTable(spark, str(tmp_path / "skewed"))
    periods_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, -1, id div 10) AS key", "id AS start"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        table.replace(periods_df, Layout.by_key("key", buckets=4, then_by=["start"]))
    hot_rows_per_file = rows(table.read_key(-1).select(F.input_file_name()))
    assert hot_rows_per_file.total() == 1000
    assert len(hot_rows_per_file) >= 3


def test_named_batch_append_is_idempotent(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "appended"))
    for batch_name in ("first", "second", "first"):
        table.append(make_df(spark, [(batch_name,)], "name string"), batch_name)
    assert rows(table.read()) == Counter([("first",), ("second",)])
    with pytest.raises(ValueError, match="name of a batch"):
        table.append(table.read(), "../elsewhere")


def test_append_does_not_narrow_existing_schema(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "appended"))
    table.append(make_df(spark, [(2**40, "old", Decimal("10.50"))], TABLE_SCHEMA))
    table.append(
        make_df(spark, [(1, 123_456, True)], "id int, pay int, remote boolean")
    )
    assert rows(table.read()) == Counter(
        [(2**40, "old", "10.50", None), (1, None, "123456", True)]
    )


def test_append_rejects_bucketed_table(table):
    with pytest.raises(ValueError, match="merge them instead"):
        table.append(table.read())


def test_scratch_uses_session_checkpoint_dir_and_deletes_only_its_own_files(spark):
    with Scratch(spark) as outer:
        retained_df = outer.keep(spark.range(3))
        with Scratch(spark) as inner:
            (inner_path,) = inner.keep(spark.range(3, numPartitions=1)).inputFiles()
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert outer.path("anything").startswith(checkpoint_dir)
        assert not HadoopFileSystem(spark, inner_path).exists(inner_path)
        (released_path,) = outer.keep(spark.range(3, numPartitions=1)).inputFiles()
        outer.release_all_but(retained_df)
        assert not HadoopFileSystem(spark, released_path).exists(released_path)
        assert retained_df.count() == 3
