"""Tests that streaming jobs process input exactly once across restarts and micro-batch replays."""

import os
from collections import Counter
from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from rosterline import (
    CURRENT_STATE,
    EMPLOYEES,
    HISTORY,
    ParquetTable,
    Partitioning,
    RawLog,
    Warehouse,
)
from rosterline.operators.history import history_of_log
from rosterline.schemas import PAYSLIPS
from rosterline.sources.scratch import Scratch
from rosterline.streaming import batches
from rosterline.streaming.batches import read_parquet_stream, read_text_stream
from rosterline.streaming.ingest import ingest_csv, with_file_names
from rosterline.streaming.marts import (
    EDIT_SESSIONS,
    maintain_department_totals,
    maintain_warehouse,
)
from rosterline.streaming.monitors import alert_out_of_order, monitor_feed
from rosterline.streaming.payslips import enrich_payslips
from tests import odd_data
from tests.brute_force import assert_warehouse_matches_log
from tests.support import (
    parse_ts,
    make_event,
    make_df,
    rows,
    stop,
    list_parquet_files,
    write_parquet,
)


class FailAfterBatchWrite(Scratch):
    """Fails the query after a micro-batch writes its output but before it is committed to the checkpoint."""

    __exit__ = stop


class StreamHarness:
    """Writes files to an input directory and runs a streaming job until all of them are processed."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.inbox = folder / "inbox"
        self.inbox.mkdir()
        self.checkpoint = str(folder / "checkpoint")
        self._numbers = count()

    def table(self, name):
        return ParquetTable(self.spark, str(self.folder / name))

    def run(self, job, stream_df, *targets, replayed=False):
        if replayed:
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                patch.setattr(batches, "Scratch", FailAfterBatchWrite)
                job(stream_df, *targets, self.checkpoint).awaitTermination()
        job(stream_df, *targets, self.checkpoint).awaitTermination()

    def deliver(self, records, job, *targets, schema=EMPLOYEES.schema, replayed=False):
        write_parquet(self.inbox / f"{next(self._numbers)}.parquet", records, schema)
        self.run(
            job,
            read_parquet_stream(self.spark, str(self.inbox), schema),
            *targets,
            replayed=replayed,
        )


@pytest.fixture
def feed(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_out_of_order_batches_match_full_build(feed, warehouse):
    events = odd_data.generate_raw_events(31, 200)
    feed.deliver(events[::2], maintain_warehouse, warehouse)
    feed.deliver(events[1::2], maintain_warehouse, warehouse, replayed=True)
    assert_warehouse_matches_log(warehouse, events)


def test_stream_increases_bucket_count_and_rewrites_only_affected_buckets(
    spark, feed, monkeypatch
):
    monkeypatch.setattr("rosterline.sources.layout.BUCKET_UNIT_BYTES", 16)
    warehouse = Warehouse(
        spark,
        str(feed.folder / "warehouse"),
        partitioning=Partitioning(staging_by_key=True),
    )
    tables = (warehouse.staging, warehouse.history)
    events = [make_event(key, "2024-01-01", "Ada") for key in range(100)]
    feed.deliver(events[:1], maintain_warehouse, warehouse)
    assert [table.layout().buckets for table in tables] == [16, 16]
    feed.deliver(events[1:-1], maintain_warehouse, warehouse)
    assert all(table.layout().buckets >= 32 for table in tables)

    files_before = list_parquet_files(warehouse.location)
    feed.deliver(events[-1:], maintain_warehouse, warehouse)
    assert len(files_before - list_parquet_files(warehouse.location)) <= 3
    assert_warehouse_matches_log(warehouse, events)


def test_read_parquet_stream_rejects_table_data_directory(spark, raw):
    raw.create()
    with pytest.raises(ValueError, match="get rewritten"):
        read_parquet_stream(spark, f"{raw.table.path}/data", EMPLOYEES.schema)


def test_running_query_reads_one_file_per_batch_and_ignores_stale_version(spark, feed):
    warehouse = Warehouse(spark, str(feed.folder / "warehouse"), marts=())
    correction = make_event(1, "2024-01-01", arrival="2025-02-01")
    for index, row in enumerate([correction, make_event(1, "2024-01-01", "Ada")]):
        write_parquet(feed.inbox / f"{index}.parquet", [row])
        os.utime(feed.inbox / f"{index}.parquet", (index, index))
    stream_df = read_parquet_stream(
        spark, str(feed.inbox), EMPLOYEES.schema, files_per_batch=1
    )
    query = maintain_warehouse(
        stream_df, warehouse, feed.checkpoint, interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
        assert query.lastProgress.batchId >= 1
    finally:
        query.stop()
    assert rows(warehouse.staging.read()) == Counter([correction])


def test_totals_retract_old_values_and_late_event_merges_sessions(spark, feed):
    warehouse = Warehouse(
        spark, str(feed.folder / "warehouse"), marts=(CURRENT_STATE, EDIT_SESSIONS)
    )
    totals = feed.table("totals")
    sessions = warehouse.marts[EDIT_SESSIONS]
    edits = [
        make_event(1, f"2024-01-01 {time}", "Ada", "Sales", "10")
        for time in ("09:00", "09:30", "10:30", "10:40")
    ]
    transfer = make_event(1, "2024-01-01 11:10:01", department="Legal")
    feed.deliver(
        [*edits, transfer, make_event(2, "2024-01-01")],
        maintain_department_totals,
        warehouse,
        totals,
    )
    assert rows(totals.read()) == Counter([("Legal", 1, 10), (None, 1, 0)])
    assert rows(sessions.read(), "event_count") == {(2,): 2}

    transfer_correction = transfer._replace(
        department=None, arrival=parse_ts("2025-02-01")
    )
    second_batch = [
        transfer_correction,
        make_event(1, "2024-01-01 10:00"),
        make_event(2, "2024-01-02", operation="delete"),
    ]
    feed.deliver(second_batch, maintain_department_totals, warehouse, totals)
    assert rows(totals.read()) == Counter([("Sales", 1, 10)])
    assert rows(sessions.read()) == Counter(
        [(1, parse_ts("2024-01-01 09:00"), parse_ts("2024-01-01 10:40"), 5)]
    )


def test_each_csv_file_is_ingested_exactly_once(spark, feed):
    raw = RawLog(spark, str(feed.folder / "raw"), with_file_names(EMPLOYEES))
    rejects = feed.table("rejects")
    for key, file_name in enumerate(["a.csv", "b.csv"]):
        (feed.inbox / file_name).write_text(
            f"header\n{key},,,,,\n{key},,,,,\ntoo few fields\n"
        )
        feed.run(
            ingest_csv,
            read_text_stream(spark, str(feed.inbox)),
            raw,
            rejects,
            replayed=bool(key),
        )
    assert rows(raw.read(), "file_name", "employee_id") == {
        ("a.csv", 0): 2,
        ("b.csv", 1): 2,
    }
    assert list(rows(raw.read(), "ingestion_ts").values()) == [2, 2]
    assert rows(rejects.read()) == Counter(
        [("a.csv", "too few fields"), ("b.csv", "too few fields")]
    )


def test_monitor_aggregates_later_batches_into_open_windows(feed):
    windows = feed.table("windows")
    feed.deliver(
        [make_event(1, "2025-01-01", "Ada", "Sales", "1", arrival="2025-01-01 00:00")],
        monitor_feed,
        windows,
    )
    invalid_event = make_event(
        None, "2024-01-01", operation="D", arrival="2025-01-01 18:00"
    )
    feed.deliver([invalid_event], monitor_feed, windows, replayed=True)
    counts = {start: tuple(metrics) for start, _, *metrics in windows.read().collect()}
    assert len(counts) == 7
    assert counts[parse_ts("2024-12-31 06:00")] == (1, 0, 0, 0, 0)
    assert counts[parse_ts("2025-01-01 00:00")] == (2, 1, 1, 1, 1)
    assert counts[parse_ts("2025-01-01 06:00")] == (1, 1, 1, 1, 1)


def test_out_of_order_alerts_fire_once_and_compare_only_with_earlier_loads(feed):
    alerts = feed.table("alerts")
    state_table = feed.table("memory")
    feed.deliver(
        [make_event(1, "2024-05-01"), make_event(1, "2024-01-01")],
        alert_out_of_order,
        alerts,
        state_table,
    )
    second_load = [
        make_event(1, time, arrival="2025-01-02")
        for time in ("2024-02-01", "2024-02-01", "2024-05-01", "2024-09-01")
    ]
    third_load = [
        make_event(1, "2024-06-01", arrival="2025-01-03"),
        make_event(2, "2020-01-01", arrival="2025-01-03"),
    ]
    feed.deliver(
        second_load + third_load, alert_out_of_order, alerts, state_table, replayed=True
    )
    assert rows(alerts.read()) == Counter(
        [
            (1, parse_ts("2024-02-01"), parse_ts("2025-01-02"), parse_ts("2024-05-01")),
            (1, parse_ts("2024-06-01"), parse_ts("2025-01-03"), parse_ts("2024-09-01")),
        ]
    )


def test_enrich_payslips_deduplicates_across_batches(spark, feed):
    history = feed.table(HISTORY.name)
    enriched = feed.table("enriched")
    events = [
        make_event(1, "2024-01-01", department="Sales"),
        make_event(1, "2024-03-01", operation="delete"),
    ]
    history.replace(
        history_of_log(make_df(spark, [*events, make_event(2, "2024-01-01")])),
        HISTORY.layout(EMPLOYEES, 0),
    )
    (other_employee_file,) = history.read_key(2).inputFiles()
    # Corrupt this file to verify partition pruning: opening it would fail the batch.
    Path(urlparse(other_employee_file).path).write_bytes(b"not parquet")
    payment_times = ["2023-12-31", "2024-02-29", "2024-03-01", None]
    payslips = [
        (payslip_id, 1, None, None, 100, parse_ts(time))
        for payslip_id, time in enumerate(payment_times)
    ]
    feed.deliver(payslips[:3], enrich_payslips, history, enriched, schema=PAYSLIPS)
    feed.deliver(
        payslips[1:], enrich_payslips, history, enriched, schema=PAYSLIPS, replayed=True
    )
    assert rows(
        enriched.read(), "payslip_id", "found", "department", "is_active"
    ) == Counter(
        [
            (0, False, None, None),
            (1, True, "Sales", True),
            (2, True, "Sales", False),
            (3, False, None, None),
        ]
    )
