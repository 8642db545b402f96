"""Tests comparing approximate aggregates with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from rosterline.queries.estimates import (
    approx_changed_employees,
    approx_salary_quantiles,
)
from rosterline.queries.model_sql import MODEL_CTES, VALID_EVENTS_SQL
from tests.support import run_sql


@pytest.fixture(params=["odd", "large"])
def data_dir(request, odd_dir, data_root):
    """Return a dataset directory. The large sample's employee count exceeds the sketch capacity."""
    return odd_dir if request.param == "odd" else str(data_root / "sf0.1")


def test_approx_quantiles_are_observed_salaries_within_rank_tolerance(spark, data_dir):
    sql = f"""WITH {MODEL_CTES} SELECT department, list(salary ORDER BY salary) AS salaries
              FROM current_state WHERE is_active AND salary IS NOT NULL GROUP BY department"""
    salaries_by_department = {
        row["department"]: row["salaries"] for row in run_sql(sql, data_dir).to_pylist()
    }
    estimates = approx_salary_quantiles(spark, data_dir).collect()
    assert len(estimates) == len(salaries_by_department)
    for department, employee_count, *quantiles in estimates:
        salaries = salaries_by_department[department]
        tolerance = 0.01 * employee_count + 1
        assert employee_count == len(salaries)
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.1, 0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(salaries, value) + 1
            max_rank = bisect_right(salaries, value)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= probability * employee_count
                <= max_rank + tolerance
            )


def test_approx_distinct_employee_counts_are_within_three_percent(spark, data_dir):
    sql = f"""SELECT date_trunc('month', ingestion_ts)::DATE AS month, list(employee_id) AS ids
              FROM {VALID_EVENTS_SQL} GROUP BY month ORDER BY month"""
    estimates = sorted(approx_changed_employees(spark, data_dir).collect())
    seen_ids = set()
    for row, exact in zip(estimates, run_sql(sql, data_dir).to_pylist(), strict=True):
        seen_ids.update(exact["ids"])
        assert (row.arrival_month, row.row_count) == (exact["month"], len(exact["ids"]))
        assert row.employees == pytest.approx(len(set(exact["ids"])), rel=0.03)
        assert row.employees_to_date == pytest.approx(len(seen_ids), rel=0.03)
