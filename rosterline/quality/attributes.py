"""Data quality audits for attribute values in the current state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.analytics.workforce import department_totals
from rosterline.functions.time import DAY, elapsed
from rosterline.operators.history import is_active
from rosterline.schemas import EMPLOYEES, ChangeLog


def find_forward_filled_attributes(
    staged: DataFrame, log: ChangeLog = EMPLOYEES
) -> DataFrame:
    """Return the attributes that are null in each active entity's latest event, and when each was last sent.

    Forward filling makes these values look as recent as the event. ``last_sent_at`` is null if no value was ever sent.
    """
    last_sent = [
        F.max(F.when(F.col(name).isNotNull(), F.col(log.time))).alias(name)
        for name in log.attributes
    ]
    return (
        staged.groupBy(log.key)
        .agg(
            F.max(log.time).alias("effective_as_of"),
            F.max_by(is_active(log), log.time).alias("active"),
            *last_sent,
        )
        .where("active")
        .unpivot(
            [log.key, "effective_as_of"],
            list(log.attributes),
            "attribute",
            "last_sent_at",
        )
        .where(~F.col("last_sent_at").eqNullSafe(F.col("effective_as_of")))
        .withColumn("days_inherited", elapsed("last_sent_at", "effective_as_of", DAY))
    )


def find_unmatched_departments(
    current_state: DataFrame, departments: DataFrame
) -> DataFrame:
    """Return headcount and salary totals for departments not in the lookup table, which division reports omit.

    ``probably_meant`` is the lookup department that differs only in case or surrounding spaces, if there is one.
    """
    normalised_name = F.lower(F.trim("department")).alias("spelling")
    suggestions = departments.groupBy(normalised_name).agg(
        F.min("department").alias("probably_meant")
    )
    return (
        department_totals(current_state)
        .join(departments, "department", "left_anti")
        .select("*", normalised_name)
        .join(suggestions, "spelling", "left")
        .drop("spelling")
    )
