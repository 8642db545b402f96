"""Reconcile payslips against the employee history. Duplicate exports of a payslip are counted once."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.analytics.workforce import staff_at_month_ends
from rosterline.functions.time import (
    MICROSECOND,
    Months,
    end_of_day,
    elapsed,
    moment,
    start_of_day,
)
from rosterline.operators.asof import asof_join
from rosterline.operators.hindsight import with_original_and_current_values
from rosterline.operators.history import valid_during
from rosterline.operators.skew import Slices
from rosterline.operators.timeline import Timeline, last_known, running_sum
from rosterline.schemas import INGESTION_TIME, EMPLOYEE_ID, EVENT_TIME
from rosterline.sources.scratch import Scratch


def with_state_when_paid(payslips: DataFrame, history: DataFrame) -> DataFrame:
    """Enrich already deduplicated payslips with the department, salary and active status as of ``paid_at``."""
    state_columns = ["department", "salary", "is_active"]
    payments = payslips.select("payslip_id", EMPLOYEE_ID, "paid_at", "gross_pay")
    periods = history.select(EMPLOYEE_ID, "valid_from", *state_columns)
    period = F.when(F.col("paid_at").isNotNull(), F.col("period"))
    return asof_join(
        payments, periods, [EMPLOYEE_ID], "paid_at", "valid_from", into="period"
    ).select(
        *payments.columns,
        period.isNotNull().alias("found"),
        *(period[name].alias(name) for name in state_columns),
    )


def _overlaps_payslip_range(payslips: DataFrame) -> Column:
    """Build a pushdown predicate for history periods that overlap the payslips' overall date range."""
    first_day, last_day = payslips.agg(
        F.min("period_start"), F.max("period_end")
    ).first()
    if first_day is None or last_day is None:
        return F.lit(False)
    return valid_during(
        datetime.combine(first_day, time.min), datetime.combine(last_day, time.max)
    )


def _periods_with_payslip_boundaries(
    periods: DataFrame, payslips: DataFrame
) -> DataFrame:
    """Union active periods with boundary rows for the start and end of each payslip's pay period."""
    bounds = F.array(
        start_of_day("period_start"), start_of_day(F.date_add("period_end", 1))
    )
    boundary_rows = payslips.select(
        "payslip_id", EMPLOYEE_ID, "gross_pay", F.posexplode(bounds).alias("edge", "at")
    )
    period_starts = periods.where("is_active").select(
        EMPLOYEE_ID,
        F.col("valid_from").alias("at"),
        F.struct("valid_from", "valid_to", "salary").alias("period"),
    )
    return boundary_rows.unionByName(period_starts, allowMissingColumns=True)


def audit_payslips(payslips: DataFrame, history: DataFrame) -> DataFrame:
    """Compare each payslip with the active time and expected pay that the history implies for its pay period.

    Two running totals are kept per employee: active time and salary times active time. Taking their difference
    between the pay period's boundaries avoids a range join of payslips to the periods they overlap.
    """
    order_by = ["at", "payslip_id", "edge"]
    payslips = payslips.select(
        "payslip_id", EMPLOYEE_ID, "gross_pay", "period_start", "period_end"
    )
    history = history.where(_overlaps_payslip_range(payslips))
    slices = Slices.plan(
        _periods_with_payslip_boundaries(history, payslips), EMPLOYEE_ID, order_by
    )
    start = F.col("period.valid_from")
    end = F.col("period.valid_to")
    salary = F.col("period.salary")
    duration = elapsed(start, end, MICROSECOND)
    running_totals = Timeline.of(
        _periods_with_payslip_boundaries(history, payslips.distinct()),
        EMPLOYEE_ID,
        order_by,
        slices,
    ).scan(
        time=running_sum(duration),
        pay=running_sum(duration * salary),
        period=last_known("period"),
    )
    # The running totals include all of a closed period and none of an open one, so adjust them to the boundary time.
    adjustment = elapsed(F.coalesce(end, start), F.least("at", end), MICROSECOND)

    def diff_boundaries(value: Column) -> Column:
        return F.max(F.when(F.col("edge") == 1, value)) - F.max(
            F.when(F.col("edge") == 0, value)
        )

    payslip_totals = (
        running_totals.rows.dropna(subset="edge")
        .groupBy("payslip_id", EMPLOYEE_ID, "gross_pay")
        .agg(
            (diff_boundaries(F.col("at")).cast("long") * 1_000_000).alias("length"),
            diff_boundaries(F.zeroifnull("time") + F.zeroifnull(adjustment)).alias(
                "time"
            ),
            diff_boundaries(
                F.zeroifnull("pay") + F.zeroifnull(adjustment * salary)
            ).alias("pay"),
        )
    )
    is_valid = (F.col(EMPLOYEE_ID).isNotNull() & (F.col("length") > 0)).eqNullSafe(True)
    return payslip_totals.select(
        "payslip_id",
        EMPLOYEE_ID,
        "gross_pay",
        F.when(~is_valid, "invalid")
        .when(F.col("time") == 0, "not_employed")
        .otherwise("employed")
        .alias("status"),
        F.when(is_valid, F.col("time") / F.col("length")).alias("active_share"),
        F.when(is_valid, F.col("pay").cast("double") / F.col("length") / 12).alias(
            "expected_pay"
        ),
    )


def unpaid_staff(
    payslips: DataFrame, history: DataFrame, months: Months | None = None
) -> DataFrame:
    """Return one row per month and employee who was active at month end but has no payslip overlapping that month.

    Args:
        months: defaults to all months from the earliest pay period to the latest, or none if there are no payslips.
    """
    payslips = payslips.where(F.col("period_start") <= F.col("period_end"))
    if months is None:
        start, end = payslips.agg(F.min("period_start"), F.max("period_end")).first()
        if start is None:
            start = date.today()
            end = date.today()
            history = history.limit(0)
        months = Months(start, end)
    first_month = F.greatest(months.number("period_start"), F.lit(0))
    last_month = F.least(months.number("period_end"), F.lit(months.count - 1))
    paid_months = (
        payslips.where(first_month <= last_month)
        .select(
            EMPLOYEE_ID, F.explode(F.sequence(first_month, last_month)).alias("month")
        )
        .select(months.last_day("month").alias("month_end"), EMPLOYEE_ID)
        .distinct()
    )
    return staff_at_month_ends(history, months).join(
        paid_months, ["month_end", EMPLOYEE_ID], "left_anti"
    )


def back_pay_candidates(payslips: DataFrame, raw: DataFrame) -> DataFrame:
    """Return payslips whose salary at the end of the pay period was changed retroactively after payment."""
    payments = (
        payslips.select(
            "payslip_id",
            EMPLOYEE_ID,
            "period_end",
            F.col("paid_at").alias(INGESTION_TIME),
        )
        .dropna()
        .distinct()
    )
    payments = payments.withColumn(EVENT_TIME, end_of_day("period_end"))
    with Scratch(payslips.sparkSession) as scratch:
        payments, (max_event_time,) = scratch.keep_measured(
            payments, last=F.max(EVENT_TIME)
        )
        salaries = with_original_and_current_values(
            payments,
            raw.where(F.col(EVENT_TIME) <= moment(max_event_time or datetime.min)),
            "salary",
        )
    return salaries.where(~F.col("then").eqNullSafe(F.col("now"))).select(
        "payslip_id",
        EMPLOYEE_ID,
        "period_end",
        F.col("then").alias("salary_then"),
        F.col("now").alias("salary_now"),
    )
