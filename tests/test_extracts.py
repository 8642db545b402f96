"""Tests for deriving change events from full extracts and reconciling history against those extracts."""

from collections import Counter

import pytest

from rosterline import ParquetTable
from rosterline.operators.extracts import reconcile
from rosterline.operators.history import history_of_log
from rosterline.plans.capture import capture_extracts
from rosterline.schemas import EXTRACTS
from tests.support import parse_ts, make_event, make_df, rows

JANUARY, FEBRUARY, MARCH = (parse_ts(f"2025-0{month}-01") for month in (1, 2, 3))

EXTRACT_ROWS = [
    (JANUARY, 1, "Ada", "Sales", 10),
    (FEBRUARY, 1, None, "Sales", None),
    (MARCH, 1, "Ada", "Sales", 10),
    (JANUARY, 2, "Ben", None, None),
    (MARCH, 2, "Ben", None, None),
    (FEBRUARY, 3, "Cy", "Legal", None),
    (MARCH, 3, "Cy", None, 30),
    (MARCH, 3, "Cy", None, 5),
    *[(JANUARY, None, "nobody's", None, None)] * 2,
]

EVENTS = [
    (1, "Ada", "Sales", 10, "create", JANUARY),
    (2, "Ben", None, None, "create", JANUARY),
    (2, "Ben", None, None, "delete", FEBRUARY),
    (2, "Ben", None, None, "update", MARCH),
    (3, "Cy", "Legal", None, "create", FEBRUARY),
    (3, "Cy", None, 30, "update", MARCH),
]


def test_incrementally_captured_events_reconcile_with_extracts(spark, raw, tmp_path):
    rejects = ParquetTable(spark, str(tmp_path / "rejects"))

    def capture(*extract_times):
        capture_extracts(
            make_df(
                spark,
                [row for row in EXTRACT_ROWS if row[0] in extract_times],
                EXTRACTS,
            ),
            raw,
            rejects,
        )

    capture(JANUARY)
    with pytest.raises(ValueError, match="who has left"):
        capture(FEBRUARY)
    capture(JANUARY, FEBRUARY)
    capture(FEBRUARY, MARCH)
    capture(JANUARY, FEBRUARY, MARCH)
    assert rows(raw.read().drop("ingestion_ts")) == Counter(EVENTS)
    assert len(rows(raw.read(), "ingestion_ts")) == 3
    assert rows(rejects.read()) == Counter(EXTRACT_ROWS[-2:])
    assert reconcile(
        history_of_log(raw.read()), make_df(spark, EXTRACT_ROWS, EXTRACTS)
    ).isEmpty()


def test_reconcile_reports_each_mismatch_type(spark):
    events = [make_event(key, "2025-01-01", "Ada", "Sales") for key in (1, 2, 3)]
    events += [
        make_event(4, "2024-01-01", operation="delete"),
        make_event(5, "2025-01-01 00:00:01"),
    ]
    extract_rows = [
        (JANUARY, key, name, None, None)
        for key, name in ((1, "Ada"), (2, "ada"), (4, None), (5, None))
    ]
    mismatches_df = reconcile(
        history_of_log(make_df(spark, events)), make_df(spark, extract_rows, EXTRACTS)
    )
    assert rows(mismatches_df, "employee_id", "issue") == Counter(
        [(2, "different"), (3, "not_listed"), (4, "inactive"), (5, "no_period")]
    )
