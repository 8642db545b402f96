"""Tests for the ML models on held-out outcomes, synthetic cases and dirty data."""

import math
from collections import Counter
from statistics import median

import pytest

from rosterline.learning.benchmark import expected_salaries
from rosterline.learning.entry_errors import suspicious_salaries
from rosterline.learning.identity import link_ids
from rosterline.operators.history import history_of_log
from rosterline.queries import learning
from rosterline.queries.inputs import YEAR_END_2024
from rosterline.queries.lookups import ACTIVE_STAFF_SQL, YEAR_END_STAFF_SQL
from rosterline.queries.model_sql import MODEL_CTES
from tests import odd_data
from tests.support import (
    assert_matches_sql,
    make_event,
    make_df,
    rows,
    run_sql,
    write_parquet,
)


def test_attrition_risk_predicts_leavers_in_next_six_months(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    leavers_sql = f"""WITH {MODEL_CTES} SELECT employee_id FROM history
                  WHERE NOT is_active AND valid_from >= '2025-01-01' AND valid_from < '2025-07-01'"""
    scored_pdf = learning.attrition_risk_model(spark, data_dir).toArrow().to_pandas()
    is_leaver = scored_pdf.employee_id.isin(
        run_sql(leavers_sql, data_dir)["employee_id"].to_pylist()
    )
    roc_auc = (scored_pdf.risk.rank()[is_leaver].mean() - (is_leaver.sum() + 1) / 2) / (
        ~is_leaver
    ).sum()
    assert roc_auc >= 0.66
    assert scored_pdf.risk.mean() == pytest.approx(is_leaver.mean(), abs=0.03)


def test_attrition_risk_handles_dirty_data_and_ignores_future_events(spark, tmp_path):
    events = odd_data.generate_raw_events(51, 600)
    write_parquet(tmp_path / "all/raw_employee_events.parquet", events)
    past_events = [
        event for event in events if event.time and event.time <= YEAR_END_2024
    ]
    write_parquet(tmp_path / "past/raw_employee_events.parquet", past_events)
    scored_df = learning.attrition_risk_model(spark, str(tmp_path / "all"))
    staff_sql = f"SELECT employee_id, department FROM ({YEAR_END_STAFF_SQL})"
    assert_matches_sql(scored_df.drop("risk"), staff_sql, str(tmp_path / "all"))
    scored_rows = rows(scored_df)
    assert all(0 <= risk <= 1 for *_, risk in scored_rows)
    assert (
        rows(learning.attrition_risk_model(spark, str(tmp_path / "past")))
        == scored_rows
    )


def test_salary_benchmark_outperforms_median_baseline(spark, data_root):
    predictions = (
        learning.salary_benchmark_model(spark, str(data_root / "sf0.01"))
        .dropna(subset="salary")
        .collect()
    )
    median_salary = median(row.salary for row in predictions)
    median_abs_error = median(
        abs(float(row.salary) - row.expected_salary) for row in predictions
    )
    assert median_abs_error <= 0.7 * float(
        median(abs(row.salary - median_salary) for row in predictions)
    )


def test_salary_benchmark_is_finite_for_all_active_employees_on_dirty_data(
    spark, odd_dir
):
    predictions_df = learning.salary_benchmark_model(spark, odd_dir)
    staff_sql = f"SELECT employee_id, department, salary FROM ({ACTIVE_STAFF_SQL})"
    assert_matches_sql(predictions_df.drop("expected_salary"), staff_sql, odd_dir)
    assert all(
        math.isfinite(prediction)
        for (prediction,) in rows(predictions_df, "expected_salary")
    )


def make_salary_events(key, *salaries, department="Sales"):
    return [
        make_event(key, f"2024-0{month}-01", "Ada", department, salary)
        for month, salary in enumerate(salaries, 1)
    ]


def make_employment_events(key, name, department, salary, start, end=None):
    hire_event = make_event(key, start, name, department, salary, "create")
    return (
        [hire_event, make_event(key, end, operation="delete")] if end else [hire_event]
    )


def test_salary_benchmark_fits_extreme_salaries_without_target_leakage(spark):
    events = [
        event
        for key in range(200)
        for event in make_salary_events(key, 40_000 + 10 * key)
    ]
    events += [
        event
        for key in range(200, 240)
        for event in make_salary_events(key, 2_000_000, department="Board")
    ]
    events += make_salary_events(
        300, 9_000, 10_000, department="Alone"
    ) + make_salary_events(301, 800_000, 900_000, department="Apart")
    predictions_df = expected_salaries(history_of_log(make_df(spark, events)))
    prediction_by_id = dict(
        predictions_df.select("employee_id", "expected_salary").collect()
    )
    assert prediction_by_id[200] == pytest.approx(2_000_000, rel=0.1)
    assert prediction_by_id[300] == prediction_by_id[301]


def test_small_department_outliers_use_department_median(spark):
    events = [
        event
        for key in range(100)
        for event in make_salary_events(key, 40_000 + 100 * key)
    ]
    board_salaries = [*range(400_000, 480_000, 10_000), 4_400_000]
    events += [
        event
        for key, salary in enumerate(board_salaries, 100)
        for event in make_salary_events(key, salary, department="Board")
    ]
    (anomaly,) = suspicious_salaries(history_of_log(make_df(spark, events))).collect()
    assert (anomaly.salary, anomaly.likely_slip) == (4_400_000, "extra_digit")
    assert anomaly.department_median == pytest.approx(440_000, rel=0.01)


def test_flags_data_entry_errors_but_not_consistently_high_salaries(spark):
    events = [
        event
        for key in range(100, 160)
        for event in make_salary_events(key, 40_000 + 100 * key, 42_000 + 100 * key)
    ]
    events += make_salary_events(1, 50_000, 5_100_000, 52_000)
    events += make_salary_events(2, 54_000, 4_500)
    events += make_salary_events(3, 0, 50_000, None, -1)
    events += make_salary_events(4, 400_000, 410_000, 430_000)
    events += [make_event(5, "2024-01-01"), make_event(6, "2024-01-01", salary="53")]
    anomalies_df = suspicious_salaries(
        history_of_log(make_df(spark, events + events[-5:]))
    )
    assert rows(
        anomalies_df, "employee_id", "salary", "finding", "likely_slip"
    ) == Counter(
        [
            (1, 5_100_000, "outlier", "cents_as_units"),
            (2, 4_500, "outlier", "monthly_as_yearly"),
            (3, 0, "not_positive", None),
            (3, -1, "not_positive", None),
            (6, 53, "outlier", "in_thousands"),
        ]
    )


def test_links_rehires_but_not_concurrent_employees_with_same_name(spark):
    events = [
        *make_employment_events(
            1, "Renée Oakhollow", "Sales", 50_000, "2020-01-01", "2021-01-01"
        ),
        *make_employment_events(
            2, "OAKHOLLOW, Renee", "sales ", 52_000, "2021-03-01", "2022-01-01"
        ),
        *make_employment_events(
            3, 'Renée "Ren" Oakhollow', "Legal", 54_000, "2022-02-01"
        ),
        *make_employment_events(
            4, "Bartol Quillfeather", "Legal", 70_000, "2020-01-01", "2021-01-01"
        ),
        *make_employment_events(5, "Bartol Quilfeather", "Legal", 71_000, "2021-02-01"),
        *make_employment_events(6, "Cy Marrow", "Sales", 40_000, "2020-01-01"),
        *make_employment_events(7, "Cy Marrow", "Sales", 90_000, "2021-01-01"),
        *make_employment_events(8, "Dee Larkspur", "Sales", 45_678, "2020-01-01"),
        *make_employment_events(9, "Dee Larkspur", "Sales", 45_678, "2020-01-02"),
        *make_employment_events(10, "", "Sales", 1, "2020-01-01", "2020-02-01"),
        *make_employment_events(11, "", "Sales", 1, "2020-03-01"),
        *make_employment_events(12, None, None, None, "2020-01-01", "2020-02-01"),
        *make_employment_events(13, None, None, None, "2020-03-01"),
    ]
    assert rows(
        link_ids(make_df(spark, events)),
        "person_id",
        "earlier_id",
        "employee_id",
        "rule",
    ) == Counter(
        [
            (1, 1, 2, "rehire_same_department"),
            (1, 2, 3, "rehire"),
            (4, 4, 5, "rehire_misspelt"),
            (8, 8, 9, "double_entry"),
        ]
    )


def test_links_best_candidate_across_former_names_and_placeholder_dates(spark):
    events = [
        *make_employment_events(
            1, "Ann Lee", "Sales", 50_000, "2020-01-01", "2023-01-01"
        ),
        *make_employment_events(
            2, "Ann Lee", "Sales", 140_000, "2020-01-01", "2023-01-15"
        ),
        *make_employment_events(3, "Ann Lee", "Sales", 50_500, "2023-03-01"),
        *make_employment_events(
            4, "Bo Kim", "Legal", 60_000, "1970-01-01", "2023-01-01"
        ),
        *make_employment_events(5, "Bo Kim", "Legal", 61_000, "2023-02-01"),
        *make_employment_events(6, "Cy Fox", "Sales", 40_000, "2016-01-01"),
        *make_employment_events(7, "Cy Fox", "Sales", 40_000, "2023-01-01"),
        *make_employment_events(
            8, "Eve First", "Sales", 70_000, "2020-01-01", "2023-01-01"
        ),
        make_event(8, "2021-01-01", "Eve Second"),
        make_event(8, "2022-01-01", "Eve Third"),
        *make_employment_events(9, "Eve Second", "Sales", 70_000, "2023-02-01"),
        *make_employment_events(
            10, "Dan Wu", "Legal", 80_000, "2020-01-01", "2023-01-01"
        ),
        *make_employment_events(11, "Ana Wu", "Legal", 80_000, "2023-01-02"),
        *make_employment_events(
            12, f"{'ab' * 1000} Long", "Legal", 90_000, "2020-01-01", "2023-01-01"
        ),
        *make_employment_events(
            13, f"{'ab' * 500}x{'ab' * 500} Long", "Legal", 90_000, "2023-01-02"
        ),
    ]
    assert rows(
        link_ids(make_df(spark, events)), "earlier_id", "employee_id"
    ) == Counter([(1, 3), (4, 5), (8, 9), (12, 13)])


def test_findings_on_dirty_data_are_independent_of_slicing(spark, odd_dir, request):
    queries = [learning.salary_entry_anomalies, learning.duplicate_person_matching]
    expected = [rows(query(spark, odd_dir)) for query in queries]
    request.getfixturevalue("as_if_large")
    assert [rows(query(spark, odd_dir)) for query in queries] == expected


def test_findings_on_sample_data_are_rare_and_unique(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    employee_count = run_sql(
        f"WITH {MODEL_CTES} SELECT employee_id FROM current_state", data_dir
    ).num_rows
    anomalies = rows(
        learning.salary_entry_anomalies(spark, data_dir), "employee_id", "entered_at"
    )
    assert 0 < anomalies.total() == len(anomalies) < employee_count / 10
    links = learning.duplicate_person_matching(spark, data_dir).collect()
    assert 0 < len(links) < employee_count / 10
    assert (
        len(links)
        == len({row.employee_id for row in links})
        == len({row.earlier_id for row in links})
    )
