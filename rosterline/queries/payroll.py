"""Payroll cost reports and reconciliation of payslips against the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterline.analytics import payroll
from rosterline.analytics.payslips import (
    audit_payslips,
    back_pay_candidates,
    unpaid_staff,
)
from rosterline.functions.time import Months
from rosterline.plans.warehouse import HISTORY
from rosterline.queries import inputs
from rosterline.queries.model_sql import (
    MODEL_CTES,
    MONTHS_CTE,
    VALID_EVENTS_SQL,
    valid_at_sql,
)
from rosterline.schemas import DEPARTMENTS, PAYSLIPS

_OVERLAP_CONDITION = (
    "valid_from < closes AND opens < coalesce(valid_to, TIMESTAMP 'infinity')"
)
_OVERLAP_MICROS_SQL = (
    "(epoch_us(least(valid_to, closes)) - epoch_us(greatest(valid_from, opens)))"
)
_PERIOD_MICROS_SQL = "any_value(epoch_us(closes) - epoch_us(opens))"

# The sums are exact; casting through VARCHAR rounds them to the nearest double.
_OVERLAP_FRACTION_SQL = (
    f"sum({_OVERLAP_MICROS_SQL})::VARCHAR::DOUBLE / {_PERIOD_MICROS_SQL}"
)
_PRORATED_PAY_SQL = f"sum({_OVERLAP_MICROS_SQL} * coalesce(salary, 0))::VARCHAR::DOUBLE / {_PERIOD_MICROS_SQL} / 12"


def monthly_payroll_cost(
    spark: SparkSession, data_dir: str, months: Months = inputs.REPORTING_MONTHS
) -> DataFrame:
    """Compute accrued salary cost and average headcount per department and month."""
    return payroll.accrued_cost_per_month(inputs.history(spark, data_dir), months)


ACCRUED_COST_SQL = f"""
WITH {MODEL_CTES}, {MONTHS_CTE}
SELECT opens::DATE AS month_start, department, {_OVERLAP_FRACTION_SQL} AS average_headcount, {_PRORATED_PAY_SQL} AS cost
FROM months JOIN history ON {_OVERLAP_CONDITION} WHERE is_active GROUP BY month_start, department
"""


def payroll_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up current headcount and salaries, with exact medians, by department, by division and in total."""
    departments = inputs.read_table(spark, data_dir, "departments", DEPARTMENTS)
    return payroll.salary_rollup(inputs.current_state(spark, data_dir), departments)


SALARY_ROLLUP_SQL = f"""
WITH {MODEL_CTES}
SELECT CASE grouping(division, department) WHEN 0 THEN 'department' WHEN 1 THEN 'division' ELSE 'total' END
           AS rollup_level,
       division, department, count(*) AS headcount, sum(salary)::DECIMAL(20, 2) AS salary_sum,
       min(salary) AS min_salary, max(salary) AS max_salary,
       median(salary::DECIMAL(18, 4))::DECIMAL(18, 3)::DOUBLE AS median_salary
FROM (FROM current_state LEFT JOIN departments USING (department) WHERE is_active)
GROUP BY ROLLUP (division, department)
"""


def top_paid_per_department(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Return the top ``places`` active employees by salary in each department."""
    return payroll.best_paid_by_department(
        inputs.current_state(spark, data_dir), places
    )


TOP_EARNERS_SQL = f"""
WITH {MODEL_CTES}
SELECT department, row_number() OVER (PARTITION BY department ORDER BY salary DESC, employee_id)::INTEGER AS pay_rank,
       employee_id, full_name, salary
FROM current_state WHERE is_active AND salary IS NOT NULL QUALIFY pay_rank <= 3
"""


def payslip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each payslip with the expected pay from the history, flagging payments to people not employed."""
    payslips = inputs.read_table(spark, data_dir, "payslips", PAYSLIPS)
    return audit_payslips(
        payslips, inputs.materialize_mart(spark, data_dir, HISTORY).read()
    )


PAYSLIP_AUDIT_SQL = f"""
WITH {MODEL_CTES},
slips AS (
    SELECT DISTINCT *, period_start::TIMESTAMP AS opens, (period_end + 1)::TIMESTAMP AS closes,
           (employee_id IS NOT NULL AND period_end >= period_start) IS TRUE AS sound
    FROM payslips),
worked AS (
    SELECT payslip_id, {_OVERLAP_FRACTION_SQL} AS share, {_PRORATED_PAY_SQL} AS pay
    FROM slips JOIN history USING (employee_id) WHERE sound AND is_active AND {_OVERLAP_CONDITION} GROUP BY payslip_id)
SELECT payslip_id, employee_id, gross_pay,
       CASE WHEN NOT sound THEN 'invalid' WHEN share IS NULL THEN 'not_employed' ELSE 'employed' END AS status,
       if(sound, coalesce(share, 0), NULL) AS active_share, if(sound, coalesce(pay, 0), NULL) AS expected_pay
FROM slips LEFT JOIN worked USING (payslip_id)
"""


def retroactive_salary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payslips whose underlying salary was changed by events ingested after payment."""
    payslips = inputs.read_table(spark, data_dir, "payslips", PAYSLIPS)
    return back_pay_candidates(payslips, inputs.open_raw_log(spark, data_dir).read())


BACK_PAY_SQL = f"""
WITH {MODEL_CTES},
slips AS (
    SELECT DISTINCT *, period_end + TIME '23:59:59' AS moment FROM payslips
    WHERE employee_id IS NOT NULL AND period_end IS NOT NULL AND paid_at IS NOT NULL),
known AS (
    SELECT payslip_id, _de_source_datetime, salary FROM slips JOIN {VALID_EVENTS_SQL} USING (employee_id)
    WHERE ingestion_ts <= paid_at AND _de_source_datetime <= moment
    QUALIFY row_number() OVER (
        PARTITION BY payslip_id, _de_source_datetime
        ORDER BY ingestion_ts DESC, full_name DESC, department DESC, salary DESC) = 1),
believed AS (SELECT payslip_id, arg_max(salary, _de_source_datetime) AS salary_then FROM known GROUP BY payslip_id)
SELECT payslip_id, s.employee_id, period_end, salary_then, salary AS salary_now
FROM slips s LEFT JOIN believed USING (payslip_id)
LEFT JOIN history h ON s.employee_id = h.employee_id AND {valid_at_sql("moment")}
WHERE salary_then IS DISTINCT FROM salary
"""


def missing_payslips(
    spark: SparkSession, data_dir: str, months: Months | None = None
) -> DataFrame:
    """Find employees who were active at the end of a payroll month but have no payslip for that month."""
    payslips = inputs.read_table(spark, data_dir, "payslips", PAYSLIPS)
    return unpaid_staff(payslips, inputs.history(spark, data_dir), months)


UNPAID_STAFF_SQL = f"""
WITH {MODEL_CTES},
sound AS (FROM payslips WHERE period_start <= period_end),
months AS (
    SELECT opens, opens + INTERVAL 1 MONTH AS closes, closes - INTERVAL 1 SECOND AS moment
    FROM (SELECT unnest(generate_series(date_trunc('month', min(period_start)), max(period_end), INTERVAL 1 MONTH))
          FROM sound) AS t(opens))
SELECT moment::DATE AS month_end, employee_id, full_name, department, salary
FROM months JOIN history h ON {valid_at_sql("moment")}
WHERE is_active AND NOT EXISTS (
    FROM sound p WHERE p.employee_id = h.employee_id AND period_start < closes AND period_end >= opens)
"""
