"""Tests for the semantics of staging, forward fill, history and current state."""

from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from rosterline.operators.history import (
    build_current_state,
    build_history,
    changed_keys,
    current_state_of_log,
    forward_fill,
    history_of_log,
    plan_log_slices,
)
from rosterline.operators.staging import stage_events
from rosterline.schemas import EMPLOYEES, ChangeLog
from tests import brute_force, odd_data
from tests.support import parse_ts, make_event, make_df, rows, session_settings


def test_deduplication_keeps_latest_ingested_row_and_breaks_ties_by_greatest_values(
    spark,
):
    correction = make_event(1, "2024-01-01", "Ada", arrival="2024-02-02")
    tie_winner = make_event(2, "2024-01-01", "Ada", "Sales", "1")
    log = [
        make_event(1, "2024-01-01", "Zoe", "Sales", "10", arrival="2024-02-01"),
        correction,
        make_event(2, "2024-01-01", "Ada", None, "99"),
        tie_winner._replace(operation="UPDATE"),
        make_event(None, "2024-01-01"),
        make_event(3, None),
    ]
    assert rows(stage_events(make_df(spark, log))) == Counter([correction, tie_winner])


def test_staging_rounds_numbers_and_converts_timestamps_to_utc(spark):
    uncast_df = make_df(spark, [make_event(0, "2024-01-01")]).withColumns(
        {
            "employee_id": F.lit(1.6),
            "salary": F.lit(Decimal("-75000.555")),
            "ingestion_ts": F.lit(datetime(2024, 6, 1, 12, tzinfo=timezone.utc)),
        }
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        staged = rows(stage_events(uncast_df))
    assert staged == Counter(
        [make_event(2, "2024-01-01", salary="-75000.56", arrival="2024-06-01 12:00")]
    )


def test_salary_overflow_raises_instead_of_being_treated_as_unchanged(spark):
    overflow_df = make_df(spark, [make_event(1, "2024-01-01")]).withColumn(
        "salary", F.lit(Decimal("123456789"))
    )
    with pytest.raises(ArithmeticException):
        stage_events(overflow_df).collect()


def test_forward_fill_continues_across_deletes_and_never_fills_backward(spark):
    log = [
        make_event(1, "2024-01-01", "Ada", operation="create"),
        make_event(1, "2024-02-01", department="Sales", salary="10"),
        make_event(1, "2024-03-01", operation="delete"),
        make_event(1, "2024-04-01", "", salary="0", operation="create"),
        make_event(2, "2024-05-01"),
    ]
    filled_df = forward_fill(make_df(spark, log))
    assert rows(filled_df, *EMPLOYEES.attributes) == Counter(
        [
            ("Ada", None, None),
            ("Ada", "Sales", 10),
            ("Ada", "Sales", 10),
            ("", "Sales", 0),
            (None, None, None),
        ]
    )
    assert rows(forward_fill(filled_df)) == rows(filled_df)


def test_only_exact_delete_operation_marks_row_inactive(spark):
    flags = {"DELETE": False, "delete ": True, "upsert": True, "": True, None: None}
    log = [
        make_event(key, "2024-01-01", operation=operation)
        for key, operation in enumerate(flags)
    ]
    assert rows(
        history_of_log(make_df(spark, log)), "employee_id", "is_active"
    ) == Counter(enumerate(flags.values()))


@pytest.mark.parametrize("seed", [1, 2])
def test_marts_built_from_raw_and_staged_events_match_brute_force(
    spark, as_if_large, seed
):
    log = odd_data.generate_raw_events(seed)
    raw_df = make_df(spark, log)
    staged_df = make_df(spark, brute_force.staging(log))
    assert (
        rows(history_of_log(raw_df))
        == rows(build_history(staged_df))
        == Counter(brute_force.history(log))
    )
    expected = Counter(brute_force.current_state(log))
    assert (
        rows(current_state_of_log(raw_df))
        == rows(build_current_state(staged_df))
        == expected
    )


def test_skew_from_many_versions_of_one_event_is_detected_and_deduplicated(
    spark, as_if_large
):
    base_events = odd_data.generate_raw_events(3)
    log = base_events + [
        make_event(101, "2024-05-05", salary=str(i)) for i in range(200)
    ]
    assert not plan_log_slices(make_df(spark, base_events)).flooded
    assert plan_log_slices(make_df(spark, log)).flooded
    assert rows(history_of_log(make_df(spark, log))) == Counter(
        brute_force.history(log)
    )


def test_changed_keys_returns_new_keys_and_keys_with_later_ingestion_ts(spark):
    processed = [
        make_event(key, "2024-06-01", arrival="2024-06-02") for key in (1, 2, 4)
    ]
    staged = [
        *processed[:2],
        make_event(2, "2020-01-01", arrival="2024-06-03"),
        make_event(3, "2020-01-01", arrival="2020-01-01"),
    ]
    changed_df = changed_keys(
        make_df(spark, staged), build_history(make_df(spark, processed))
    )
    assert rows(changed_df) == Counter(
        [
            (2, parse_ts("2024-06-03"), parse_ts("2024-06-02")),
            (3, parse_ts("2020-01-01"), None),
        ]
    )


def test_change_log_rejects_attributes_missing_from_schema():
    with pytest.raises(ValueError, match="grade"):
        ChangeLog(EMPLOYEES.schema, attributes=("full_name", "grade"))
