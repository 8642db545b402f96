"""Tests for data quality and history integrity checks."""

from collections import Counter

import pytest

from rosterline.operators.history import history_of_log
from rosterline.quality.data_tests import (
    DataTestError,
    Verdict,
    accepted_values,
    count_failures,
    not_null,
    unique,
)
from rosterline.quality.integrity import find_history_violations
from tests import odd_data
from tests.support import make_df, rows


def test_validation_runs_all_data_tests_and_reports_failures(spark):
    df = make_df(
        spark,
        [(1, "a"), (1, "b"), (1, None), (None, "c"), (None, "a")],
        "id int, kind string",
    )
    tests = [
        not_null("id"),
        unique("id"),
        unique("id", "kind"),
        accepted_values("kind", ["a", "b", "c"]),
    ]
    result = Verdict.of(count_failures({"things": df}, {"things": tests}))
    assert {(row.test, row.column_name): row.failures for row in result.outcomes} == {
        ("not_null", "id"): 2,
        ("unique", "id"): 1,
        ("unique", "id, kind"): 0,
        ("accepted_values", "kind"): 0,
    }
    assert not result.passed
    result.require("kind")
    with pytest.raises(DataTestError, match=r"unique\(id\) on things"):
        result.require("id")
    assert rows(not_null("kind").failures(df)) == Counter([(1, None)])


def test_built_history_has_no_integrity_violations(spark):
    assert find_history_violations(
        history_of_log(make_df(spark, odd_data.generate_raw_events(41)))
    ).isEmpty()
