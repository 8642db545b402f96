"""Predict the probability that an active employee leaves in the coming months."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.functions.numbers import clamp
from rosterline.functions.time import DAY, SECOND, elapsed, moment
from rosterline.learning.pay_levels import log_salary, with_pay_levels
from rosterline.operators.skew import skew_join
from rosterline.schemas import EMPLOYEE_ID
from rosterline.sources.scratch import Scratch

# Smoothing strength: the sample size at which a department's turnover rate and the overall rate have equal weight.
_TURNOVER_PRIOR = 100


def _snapshots(
    history: DataFrame, cutoff: datetime, horizon_months: int, lookbacks: int
) -> DataFrame:
    """Snapshot active employees at the cutoff (``age`` 0) and at whole horizons before it.

    Earlier snapshots are labeled with whether the employee left during the following horizon.
    """
    valid_from = F.col("valid_from")
    valid_to = F.col("valid_to")
    snapshot_time = F.col("taken")

    def subtract_horizons(count: Column) -> Column:
        # Offset by one second so that a month-end cutoff maps to the end of earlier months.
        return (
            moment(cutoff + SECOND)
            - F.make_ym_interval(months=count * horizon_months)
            - F.lit(SECOND)
        )

    has_started = valid_from <= snapshot_time
    is_effective = has_started & (valid_to.isNull() | (valid_to > snapshot_time))
    was_inactive = has_started & ~F.col("is_active").eqNullSafe(True)
    leaves_in_horizon = (
        ~has_started
        & (valid_from <= subtract_horizons(F.col("age") - 1))
        & F.col("is_active").eqNullSafe(False)
    )
    return (
        history.where(valid_from <= moment(cutoff))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(lookbacks))))
        .withColumn("taken", subtract_horizons(F.col("age")))
        .groupBy(EMPLOYEE_ID, "age", snapshot_time)
        .agg(
            F.max(
                F.when(is_effective, F.struct("is_active", "department", "salary"))
            ).alias("state"),
            F.coalesce(F.max(F.when(was_inactive, valid_to)), F.min(valid_from)).alias(
                "spell_start"
            ),
            F.max(was_inactive).alias("has_returned"),
            F.max(leaves_in_horizon).cast("double").alias("left"),
        )
        .where("state.is_active")
        .select(
            EMPLOYEE_ID,
            "age",
            "state.department",
            "state.salary",
            elapsed("spell_start", snapshot_time, DAY).alias("spell_days"),
            "has_returned",
            F.when(F.col("age") > 0, F.col("left")).alias("left"),
        )
    )


def _features(base_rate: float) -> Column:
    pay_gap = clamp(F.zeroifnull(log_salary() - F.col("pay_level")), -0.5, 0.5)
    turnover = (F.zeroifnull("leavers") + base_rate * _TURNOVER_PRIOR) / (
        F.zeroifnull("examples") + _TURNOVER_PRIOR
    )
    return array_to_vector(
        F.array(
            F.log(turnover / (1 - turnover)),
            F.zeroifnull("pay_level"),
            pay_gap,
            F.least(pay_gap, F.lit(0.0)),
            F.exp(-F.col("spell_days") / 180),
            F.col("has_returned").cast("double"),
        )
    )


def attrition_risk(
    history: DataFrame, cutoff: datetime, horizon_months: int = 6, lookbacks: int = 2
) -> DataFrame:
    """Predict the probability of a delete event within the next horizon for each employee active at the cutoff.

    A logistic regression is trained on the ``lookbacks`` horizons that ended by the cutoff. The features are
    department turnover and pay level, the employee's pay relative to that level, tenure and rehire status.
    No data dated after the cutoff is used.
    """
    scratch = Scratch(history.sparkSession)
    snapshots, stats = scratch.keep_measured(
        _snapshots(history, cutoff, horizon_months, lookbacks), rate=F.avg("left")
    )
    is_current = F.col("age") == 0
    if stats["rate"] in (None, 0, 1):
        # Training requires both classes, so fall back to a constant risk.
        return snapshots.where(is_current).select(
            EMPLOYEE_ID, "department", F.lit(float(stats["rate"] or 0)).alias("risk")
        )

    snapshots = with_pay_levels(snapshots, scratch)
    turnover = snapshots.groupBy("department_id").agg(
        F.sum("left").alias("leavers"), F.count("left").alias("examples")
    )
    features_df = skew_join(snapshots, scratch.keep(turnover), "department_id", "left")
    features_df = features_df.withColumn("features", _features(stats["rate"]))
    model = LogisticRegression(labelCol="left", regParam=1e-3, tol=1e-9).fit(
        features_df.where(~is_current)
    )
    risk = F.round(vector_to_array(F.col("probability"))[1], 6)
    return model.transform(features_df.where(is_current)).select(
        EMPLOYEE_ID, "department", risk.alias("risk")
    )
