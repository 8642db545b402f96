"""Detect likely salary entry errors, such as typos and incorrect units."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.functions.text import label_id
from rosterline.learning.pay_levels import log_salary, with_pay_levels
from rosterline.operators.history import to_entity_timeline
from rosterline.operators.timeline import Timeline, following, previous
from rosterline.schemas import EMPLOYEE_ID
from rosterline.sources.scratch import Scratch

# Common entry errors, mapped to the ratio of the entered value to the intended value.
ENTRY_ERROR_FACTORS = {
    "cents_as_units": 100,
    "extra_digit": 10,
    "missing_digit": 1 / 10,
    "monthly_as_yearly": 1 / 12,
    "in_thousands": 1 / 1000,
}

# Maximum log distance between an entry's ratio and an error factor for the entry to be attributed to that error.
_ENTRY_ERROR_TOLERANCE = math.log(1.5)


def _salary_entries(history: DataFrame | Timeline) -> DataFrame:
    """Return salary change events with the employee's previous (``before``) and next (``after``) entries."""
    entry = F.struct("salary", "department")
    return (
        to_entity_timeline(history)
        .scan(before=previous(entry))
        .where(~F.col("salary").eqNullSafe(F.col("before.salary")))
        .scan(after=following(entry))
        .rows.select(
            EMPLOYEE_ID,
            F.col("valid_from").alias("entered_at"),
            "department",
            "salary",
            "before",
            "after",
        )
    )


def _log_salary_distance(left_col: str, right_col: str) -> Column:
    return F.abs(log_salary(left_col) - log_salary(right_col))


def _expected_salary() -> Column:
    """Return the adjacent salary closest to the department pay level, or that level if neither is within tolerance."""
    candidates = [
        F.struct(
            F.abs(log_salary(col_name) - F.col("pay_level")).alias("gap"),
            F.col(col_name).cast("double").alias("salary"),
        )
        for col_name in ("before.salary", "after.salary")
    ]
    nearest = F.least(
        *(
            F.when(candidate["gap"] <= F.col("tolerance"), candidate)
            for candidate in candidates
        )
    )
    return F.coalesce(nearest["salary"], F.exp("pay_level"))


def suspicious_salaries(
    history: DataFrame | Timeline, max_deviations: float = 5.0, jump_factor: float = 2.0
) -> DataFrame:
    """Return likely incorrect salary entries with the anomaly type (``finding``) and the expected salary.

    - 'not_positive': zero or negative.
    - 'outlier': more than ``max_deviations`` from the department pay level, and not within a factor of
      ``jump_factor`` of the employee's previous or next entry. This avoids flagging consistently high pay
      or a large raise on transfer to a higher-paying department.
    - 'reverted_jump': plausible for the department, but a jump that the next entry reverts without
      any change of department.

    ``likely_slip`` is the key in :data:`ENTRY_ERROR_FACTORS` that would explain the ``ratio`` to ``expected_salary``.
    """
    entries = _salary_entries(history)
    log_jump = math.log(jump_factor)
    scratch = Scratch(entries.sparkSession)
    entries = with_pay_levels(scratch.keep(entries), scratch).withColumn(
        "tolerance", F.greatest(F.col("pay_spread") * max_deviations, F.lit(log_jump))
    )
    min_adjacent_gap = F.least(
        _log_salary_distance("salary", "before.salary"),
        _log_salary_distance("salary", "after.salary"),
    )
    is_isolated = ~(min_adjacent_gap < log_jump).eqNullSafe(True)
    department_id = F.col("department_id")
    same_department = (label_id("before.department") == department_id) & (
        label_id("after.department") == department_id
    )
    pay_level_gap = F.abs(log_salary() - F.col("pay_level"))
    # Require the adjacent entries to be more plausible, so a valid salary between two identical errors is not flagged.
    is_reverted = (
        _log_salary_distance("before.salary", "after.salary") < log_jump / 2
    ) & (F.abs(log_salary("before.salary") - F.col("pay_level")) < pay_level_gap)
    finding = (
        F.when(F.col("salary") <= 0, "not_positive")
        .when(is_isolated & (pay_level_gap > F.col("tolerance")), "outlier")
        .when(is_isolated & same_department & is_reverted, "reverted_jump")
    )
    error_candidates = [
        F.struct(
            F.abs(F.log("ratio") - math.log(factor)).alias("miss"),
            F.lit(error_type).alias("slip"),
        )
        for error_type, factor in ENTRY_ERROR_FACTORS.items()
    ]
    best_match = F.least(*error_candidates)
    return (
        entries.withColumns(
            {"finding": finding, "expected_salary": F.round(_expected_salary(), 2)}
        )
        .dropna(subset="finding")
        .withColumn(
            "ratio", F.try_divide(F.col("salary").cast("double"), "expected_salary")
        )
        .select(
            EMPLOYEE_ID,
            "entered_at",
            "department",
            "salary",
            F.col("before.salary").alias("previous_salary"),
            F.col("after.salary").alias("next_salary"),
            F.round(F.exp("own_pay_level"), 2).alias("department_median"),
            "expected_salary",
            "ratio",
            "finding",
            F.when(
                best_match["miss"] <= _ENTRY_ERROR_TOLERANCE, best_match["slip"]
            ).alias("likely_slip"),
        )
    )
