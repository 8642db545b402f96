"""Tests for physical plan properties that determine how the jobs scale."""

import pytest

from rosterline.analytics import lookups
from rosterline.operators.history import changed_keys, history_of_log
from rosterline.operators.skew import rows_per_slice
from rosterline.operators.staging import stage_events
from rosterline.plans.warehouse import HISTORY
from rosterline.queries import audits, careers, histories, inputs, payroll, workforce
from rosterline.schemas import LOOKUP_REQUESTS
from tests.support import parse_ts, plan, session_settings


@pytest.fixture(scope="module")
def log(spark, odd_dir):
    return inputs.open_raw_log(spark, odd_dir)


@pytest.fixture(scope="module")
def history(spark, odd_dir):
    return inputs.materialize_mart(spark, odd_dir, HISTORY).read()


def test_history_from_raw_log_uses_one_shuffle_and_one_sort(log):
    physical_plan = plan(history_of_log(log.read()))
    assert (physical_plan.count("Exchange"), physical_plan.count("Sort [")) == (1, 1)


def test_staging_drops_duplicates_before_shuffle(log):
    before_shuffle = plan(stage_events(log.read())).partition("Exchange")[2]
    assert "WindowGroupLimit" in before_shuffle


def test_watermark_filter_is_pushed_down(log):
    assert "GreaterThan(ingestion_ts,2025-01-01" in plan(
        stage_events(log.read(after=parse_ts("2025-01-01"))), "formatted"
    )


def test_change_detection_shuffles_two_columns_once(log, history):
    changed_df = changed_keys(log.read(), history)
    assert plan(changed_df).count("Exchange") == 1
    assert "full_name" not in plan(changed_df, "formatted")


def test_lookup_pushes_down_key_and_timestamp_filters(history):
    physical_plan = plan(
        lookups.state_at(history, 102, parse_ts("2024-01-12")), "formatted"
    )
    assert "EqualTo(employee_id,102)" in physical_plan
    assert "LessThanOrEqual(valid_from,2024-01-12" in physical_plan
    assert "Exchange" not in physical_plan


def test_as_of_lookup_uses_no_join(spark, odd_dir, history):
    requests_df = inputs.read_table(spark, odd_dir, "lookup_requests", LOOKUP_REQUESTS)
    assert "Join" not in plan(lookups.lookup_periods_as_of(history, requests_df))


@pytest.mark.parametrize(
    "report",
    [
        careers.salary_changes,
        careers.employment_spells,
        careers.attribute_change_log,
        histories.history_without_no_op_rows,
        workforce.monthly_workforce_movements,
        audits.load_audit,
    ],
    ids=lambda report: report.__name__,
)
def test_chained_windows_scan_log_once_after_hot_keys_are_isolated(
    spark, odd_dir, as_if_large, report
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert plan(report(spark, odd_dir)).count("raw_employee_events") == 1


def test_back_pay_uses_no_arrow_udfs(spark, odd_dir):
    assert "Arrow" not in plan(payroll.retroactive_salary_changes(spark, odd_dir))


def test_in_memory_slice_size_does_not_grow_with_table_size(spark):
    assert rows_per_slice(spark, 10**6, small=True) == rows_per_slice(
        spark, 10**9, small=True
    )
