"""Tests that compare reports on one employee's history with hand-calculated results."""

from collections import Counter
from datetime import date

import pytest

from rosterline.analytics.careers import raises_and_cuts, spells_of_employment
from rosterline.analytics.payslips import back_pay_candidates, unpaid_staff
from rosterline.analytics.workforce import movements_per_month
from rosterline.operators.history import history_of_log
from rosterline.operators.periods import merge_unchanged_periods
from rosterline.quality.feed import audit_loads
from rosterline.schemas import PAYSLIPS
from tests.support import parse_ts, make_event, make_df, rows

# A hire, an erroneous raise corrected two loads later, an April termination and a May rehire in another department.
LOG = [
    make_event(1, "2025-01-01", "Ada", "Sales", "100", "create", arrival="2025-01-01"),
    make_event(1, "2025-02-01", salary="900", arrival="2025-02-01"),
    make_event(1, "2025-03-01", salary="120", arrival="2025-04-05"),
    make_event(1, "2025-02-01", arrival="2025-05-01"),
    make_event(1, "2025-04-11", operation="delete", arrival="2025-05-01"),
    make_event(1, "2025-05-01", department="Legal", arrival="2025-05-01"),
    make_event(None, "2025-05-01", arrival="2025-05-01"),
]


@pytest.fixture
def history(spark):
    return history_of_log(make_df(spark, LOG))


def make_payslips_df(spark, *months_and_pay_dates):
    payslips = [
        (
            payslip_id,
            1,
            date(2025, month, 1),
            date(2025, month, 28),
            10,
            parse_ts(paid_at),
        )
        for payslip_id, (month, paid_at) in enumerate(months_and_pay_dates)
    ]
    return make_df(spark, payslips, PAYSLIPS)


def test_salary_changes(history):
    assert rows(raises_and_cuts(history)) == {
        (1, parse_ts("2025-03-01"), "Sales", 100, 120, 20, 0.2, 59): 1
    }


def test_employment_spells(history):
    assert rows(spells_of_employment(history)) == Counter(
        [
            (
                1,
                1,
                parse_ts("2025-01-01"),
                parse_ts("2025-04-11"),
                "Sales",
                "Sales",
                None,
            ),
            (1, 2, parse_ts("2025-05-01"), None, "Legal", "Legal", 20),
        ]
    )


def test_merge_unchanged_periods(history):
    merged_df = merge_unchanged_periods(history).where("periods > 1")
    assert rows(merged_df, "valid_from", "valid_to", "periods") == {
        (parse_ts("2025-01-01"), parse_ts("2025-03-01"), 2): 1
    }


def test_monthly_workforce_movements(history):
    assert rows(
        movements_per_month(history),
        "month_start",
        "department",
        "hires",
        "rehires",
        "leavers",
    ) == Counter(
        [
            (date(2025, 1, 1), "Sales", 1, 0, 0),
            (date(2025, 4, 1), "Sales", 0, 0, 1),
            (date(2025, 5, 1), "Legal", 0, 1, 0),
        ]
    )


def test_load_audit(spark):
    assert sorted(row[1:] for row in audit_loads(make_df(spark, LOG)).collect()) == [
        (1, 0, 1, 0, 1, 0),
        (1, 0, 1, 0, 1, 0),
        (1, 0, 1, 0, 1, 1),
        (4, 1, 2, 1, 1, 0),
    ]


def test_missing_payslips_are_detected_within_payroll_date_range(spark, history):
    assert rows(
        unpaid_staff(make_payslips_df(spark, (2, None), (5, None)), history),
        "month_end",
    ) == {(date(2025, 3, 31),): 1}
    assert unpaid_staff(make_payslips_df(spark), history).isEmpty()


def test_back_pay_detects_late_arriving_and_retracted_raises(spark):
    payments = [
        (1, "2024-12-31"),
        (1, "2025-01-01"),
        (2, "2025-04-30"),
        (2, "2025-05-01"),
        (3, "2025-03-31"),
    ]
    candidates_df = back_pay_candidates(
        make_payslips_df(spark, *payments, (3, "2025-04-05")), make_df(spark, LOG)
    )
    assert rows(candidates_df, "payslip_id", "salary_then", "salary_now") == Counter(
        [(0, None, 100), (2, 900, 100), (4, 900, 120)]
    )
