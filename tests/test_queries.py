"""Tests that compare each query expressible in SQL with its reference SQL."""

import pytest

from rosterline.queries import (
    audits,
    builds,
    careers,
    estimates,
    extracts,
    histories,
    loads,
    lookups,
    maintenance,
    organisation,
    payroll,
    recovery,
    runs,
    workforce,
)
from tests.support import assert_matches_sql, session_settings

# Jobs that maintain a warehouse. Their own tests cover dirty data and failure recovery.
JOBS = {
    loads.raw_batch_append: loads.APPENDED_LOG_SQL,
    builds.staging_full_build: builds.STAGING_SQL,
    builds.staging_incremental_merge: builds.STAGING_SQL,
    builds.history_full_build: builds.HISTORY_SQL,
    builds.history_incremental_merge: builds.HISTORY_SQL,
    builds.current_state_full_build: builds.CURRENT_STATE_SQL,
    builds.current_state_incremental_merge: builds.CURRENT_STATE_SQL,
    builds.full_refresh_run: builds.MODEL_TOTALS_SQL,
    recovery.incremental_run_restart: recovery.RECOVERED_TABLES_SQL,
    runs.published_views: runs.VIEW_ROWS_SQL,
    runs.warehouse_relayout: builds.HISTORY_SQL,
    builds.staging_schema_sync: builds.SYNCED_STAGING_SQL,
    builds.history_schema_sync: builds.SYNCED_HISTORY_SQL,
    maintenance.late_event_repair: maintenance.REPAIRED_PERIODS_SQL,
    maintenance.imported_history_backfill: maintenance.BACKFILL_EVENTS_SQL,
    maintenance.load_rollback: maintenance.ROLLED_BACK_HISTORY_SQL,
    maintenance.history_retention_purge: maintenance.PURGED_HISTORY_SQL,
}

REPORTS = {
    loads.synthetic_log_load: loads.SYNTHETIC_LOG_SQL,
    runs.caller_test_suite_run: runs.CALLER_TEST_FAILURES_SQL,
    extracts.snapshot_change_capture: extracts.CAPTURED_EVENTS_SQL,
    extracts.extract_reconciliation: extracts.EXTRACT_MISMATCHES_SQL,
    builds.staging_time_range_read: builds.STAGED_MONTH_SQL,
    builds.forward_fill_events: builds.FORWARD_FILL_SQL,
    builds.changed_employee_detection: builds.CHANGED_EMPLOYEES_SQL,
    lookups.active_employee_lookup: lookups.ACTIVE_EMPLOYEE_SQL,
    lookups.active_employees: lookups.ACTIVE_STAFF_SQL,
    lookups.highest_paid_employee: lookups.HIGHEST_PAID_SQL,
    lookups.salary_history_by_name: lookups.SALARY_HISTORY_SQL,
    lookups.active_employees_as_of: lookups.YEAR_END_STAFF_SQL,
    lookups.first_state_by_name: lookups.FIRST_STATE_SQL,
    lookups.employee_state_at_time: lookups.STATE_AT_TIME_SQL,
    lookups.point_in_time_lookups: lookups.AS_OF_LOOKUPS_SQL,
    audits.data_tests: audits.TEST_FAILURES_SQL,
    audits.event_quarantine: audits.RULE_VIOLATIONS_SQL,
    audits.duplicate_event_report: audits.DUPLICATE_EVENTS_SQL,
    audits.load_audit: audits.LOAD_AUDIT_SQL,
    audits.arrival_lag_profile: audits.ARRIVAL_LAGS_SQL,
    audits.lifecycle_violations: audits.LIFECYCLE_ISSUES_SQL,
    audits.history_integrity_check: audits.HISTORY_VIOLATIONS_SQL,
    audits.inherited_attribute_report: audits.FORWARD_FILLED_ATTRIBUTES_SQL,
    audits.unlisted_department_report: audits.UNMATCHED_DEPARTMENTS_SQL,
    histories.history_as_known_at: histories.AS_OF_HISTORY_SQL,
    histories.bitemporal_history: histories.BITEMPORAL_HISTORY_SQL,
    histories.history_without_no_op_rows: histories.COLLAPSED_HISTORY_SQL,
    histories.other_entity_history: histories.CUSTOMER_HISTORY_SQL,
    careers.attribute_change_log: careers.ATTRIBUTE_CHANGES_SQL,
    careers.salary_changes: careers.SALARY_CHANGES_SQL,
    careers.employment_spells: careers.EMPLOYMENT_SPELLS_SQL,
    careers.state_diff_between_dates: careers.WORKFORCE_DIFFERENCE_SQL,
    workforce.month_end_snapshots: workforce.MONTH_END_STAFF_SQL,
    workforce.daily_headcount: workforce.DAILY_HEADCOUNT_SQL,
    workforce.headcount_restatement: workforce.RESTATED_HEADCOUNTS_SQL,
    workforce.monthly_workforce_movements: workforce.MOVEMENTS_SQL,
    workforce.department_transfer_matrix: workforce.TRANSFER_FLOWS_SQL,
    workforce.hire_cohort_retention: workforce.COHORT_RETENTION_SQL,
    payroll.monthly_payroll_cost: payroll.ACCRUED_COST_SQL,
    payroll.payroll_rollup: payroll.SALARY_ROLLUP_SQL,
    payroll.top_paid_per_department: payroll.TOP_EARNERS_SQL,
    payroll.payslip_audit: payroll.PAYSLIP_AUDIT_SQL,
    payroll.retroactive_salary_changes: payroll.BACK_PAY_SQL,
    payroll.missing_payslips: payroll.UNPAID_STAFF_SQL,
    organisation.reporting_chains: organisation.MANAGEMENT_CHAINS_SQL,
    organisation.manager_team_rollup: organisation.TEAM_TOTALS_SQL,
    estimates.approx_hot_employees: estimates.HEAVY_HITTER_EMPLOYEES_SQL,
}


def parametrize_queries(queries):
    return pytest.mark.parametrize(
        "query, sql", queries.items(), ids=[query.__name__ for query in queries]
    )


@parametrize_queries(JOBS | REPORTS)
def test_query_matches_sql_on_sample_tables(spark, data_root, query, sql):
    data_dir = str(data_root / "sf0.001")
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@parametrize_queries(REPORTS)
def test_report_matches_sql_on_edge_cases_with_hot_keys_in_non_utc_time_zone(
    spark, odd_dir, as_if_large, query, sql
):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_matches_sql(query(spark, odd_dir), sql, odd_dir)
