"""Tests for loading the raw log from batches, CSV files and the synthetic data generator."""

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rosterline.operators.history import current_state_of_log, history_of_log
from rosterline.schemas import EMPLOYEES
from rosterline.sources.csv_files import load_seed, parse_lines
from rosterline.sources.files import HadoopFileSystem
from rosterline.sources.synthetic import generate_events
from rosterline.sources.table import ParquetTable
from tests.support import (
    Stopped,
    parse_ts,
    make_event,
    make_df,
    rows,
    session_settings,
    stop,
    list_parquet_files,
)

HEADER = ",".join(EMPLOYEES.batch_schema.names)
BATCH = [
    make_event(1, "2024-01-01", operation="CREATE"),
    make_event(1, "2024-01-01", operation="CREATE"),
    make_event(None, None),
]


@pytest.fixture
def batch(spark):
    return make_df(spark, BATCH, EMPLOYEES.batch_schema)


def test_append_adds_uncleaned_rows_with_one_ingestion_ts_and_keeps_existing_files(
    spark, raw, batch
):
    existing_events = [make_event(2, "2023-01-01", arrival="2024-12-31")]
    raw.create(make_df(spark, existing_events))
    files_before = list_parquet_files(raw.table.path)
    raw.append(batch, parse_ts("2025-01-01"))
    assert rows(raw.read()) == Counter(existing_events + BATCH)
    assert rows(
        raw.read(after=parse_ts("2024-12-31"), until=parse_ts("2025-01-01"))
    ) == Counter(BATCH)
    assert files_before < list_parquet_files(raw.table.path)


def test_interrupted_append_adds_no_rows_and_retries_are_idempotent(
    raw, batch, monkeypatch
):
    raw.create()
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(HadoopFileSystem, "publish", stop)
        raw.append(batch, name="monday")
    assert raw.read().isEmpty()
    raw.append(batch, name="monday")
    raw.append(batch, name="monday")
    assert rows(raw.read(), "ingestion_ts") == {(raw.last_arrival(),): len(BATCH)}


def test_append_rejects_load_that_incremental_runs_would_skip(spark, raw, batch):
    raw.create(make_df(spark, BATCH))
    with pytest.raises(ValueError, match="already has a load"):
        raw.append(batch, parse_ts("2025-01-01"))


def test_batch_schema_is_validated(raw, batch):
    invalid_df = batch.withColumnRenamed("department", "team").withColumn(
        "salary", F.lit("many")
    )
    with pytest.raises(
        ValueError, match="missing: department; unexpected: team; mistyped: salary"
    ):
        raw.stamp(invalid_df)


VALID_LINES = {
    "7,Ada,Sales,10,CREATE,2024-02-29 01:02:03.5": (
        7,
        "Ada",
        "Sales",
        10,
        "CREATE",
        parse_ts("2024-02-29 01:02:03.5"),
    ),
    '"-7","Oak, ""Ada""", Sales ,"-0.005",,': (
        -7,
        'Oak, "Ada"',
        " Sales ",
        Decimal("-0.01"),
        None,
        None,
    ),
    '9223372036854775807,"""",,99999999.994,,': (
        2**63 - 1,
        '"',
        None,
        Decimal("99999999.99"),
        None,
        None,
    ),
    f"007,{'x' * 50_000},\\,1.{'9' * 60},,": (7, "x" * 50_000, "\\", 2, None, None),
    ',"",,,,': (None,) * 6,
}

# Deliberately malformed synthetic lines.
MALFORMED_LINES = [
    "",
    HEADER,
    "7,,,,",
    "7,,,,,,",
    '7,"Ada,,,,',
    '7,A"da,,,,',
    '7,"Ada"x,,,,',
    *(f"{key},,,,," for key in ("7x", " 7", "+7", "7.0", "9223372036854775808")),
    *(f"7,,,{salary},," for salary in ('"1,200"', "1e3", ".5", "99999999.995")),
    *(
        f"7,,,,,{ts}"
        for ts in (
            "2024-01-01",
            "2023-02-29 00:00:00",
            "2024-01-01 24:00:00",
            "2024-01-01T00:00:00",
        )
    ),
    "7,,,,,2024-01-01 00:00:00.1234567",
]


def test_parse_lines_accepts_only_well_formed_lines(spark):
    lines_df = make_df(
        spark, [(line,) for line in (*VALID_LINES, *MALFORMED_LINES)], "line string"
    )
    parsed = {
        line: record and tuple(record)
        for line, record in parse_lines(lines_df, EMPLOYEES.batch_schema).collect()
    }
    assert parsed == VALID_LINES | dict.fromkeys(MALFORMED_LINES)


def test_load_seed_skips_only_first_line_of_split_files_and_overwrites_log(
    spark, raw, tmp_path
):
    seed_dir = tmp_path / "seeds"
    rejects = ParquetTable(spark, str(tmp_path / "rejects"))
    seed_dir.mkdir()
    (seed_dir / "long.csv").write_text(
        "\n".join([HEADER, *(f"{key},Ada,,,," for key in range(200))])
    )
    (seed_dir / "a b+c.csv").write_text(
        "\r\n".join(["999,no header,,,,", "5,,,,,", "", HEADER, ",,,,,", ""])
    )
    raw.create(make_df(spark, BATCH))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        load_seed(str(seed_dir), raw, rejects, parse_ts("2026-01-01"))
    expected = Counter((key, parse_ts("2026-01-01")) for key in (*range(200), 5, None))
    assert rows(raw.read(), "employee_id", "ingestion_ts") == expected
    assert rows(rejects.read()) == Counter([("a b+c.csv", ""), ("a b+c.csv", HEADER)])


def test_generated_log_has_expected_totals(spark, raw):
    log_df = raw.stamp(generate_events(spark))
    assert log_df.count() == 8297
    agg_exprs = [
        "count(*)",
        "count_if(NOT is_active)",
        "sum(salary)",
        "count_if(full_name IS NULL)",
    ]
    assert history_of_log(log_df).selectExpr(*agg_exprs).first() == (
        8197,
        40,
        552_207_000,
        0,
    )
    assert current_state_of_log(log_df).selectExpr(*agg_exprs).first() == (
        1000,
        0,
        73_583_500,
        0,
    )


def test_generated_dates_are_clamped_to_month_end_at_each_step(spark):
    january_31_hire_df = generate_events(spark, 70_000).where("employee_id = 70100")
    times = sorted(ts for (ts,) in rows(january_31_hire_df, "_de_source_datetime"))
    assert [times[0], *times[-3:]] == [
        parse_ts(f"2024-{day} 00:28:20") for day in ("01-31", "09-30", "11-30", "12-30")
    ]
