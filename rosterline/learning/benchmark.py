"""Estimate benchmark salaries from department and employment history."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterline.functions.text import label_id
from rosterline.functions.time import DAY, null_if_placeholder, since_epoch
from rosterline.learning.pay_levels import log_salary
from rosterline.operators.history import to_entity_timeline
from rosterline.operators.skew import skew_join
from rosterline.operators.timeline import Timeline, previous
from rosterline.schemas import EMPLOYEE_ID
from rosterline.sources.scratch import Scratch

_FOLDS = 5

# Huber threshold: rows with a larger log-salary residual are downweighted to limit the effect of entry errors.
_HUBER_ERROR = 0.3
_REFITS = 2

# Date features scale linearly within about this many years of the mean hire date, and logarithmically beyond.
_YEAR_SCALE = 5.0


def _profiles(history: DataFrame | Timeline) -> DataFrame:
    """Build one profile per active employee. The current salary is the only column derived from pay."""
    year = since_epoch(null_if_placeholder("valid_from"), DAY) / 365.25
    department_changed = ~label_id("department").eqNullSafe(F.col("old_department_id"))
    return (
        to_entity_timeline(history)
        .scan(old_department_id=previous(label_id("department")))
        .rows.groupBy(EMPLOYEE_ID)
        .agg(
            F.max_by(F.struct("is_active", "department", "salary"), "valid_from").alias(
                "now"
            ),
            F.min(year).alias("hired"),
            F.max(F.when(department_changed, year)).alias("last_moved"),
            F.count_if(department_changed).alias("postings"),
            F.max(F.col("is_active").eqNullSafe(False)).alias("has_returned"),
        )
        .where("now.is_active")
        .select("*", "now.department", "now.salary")
        .drop("now")
        .withColumns(
            {
                "department_id": label_id("department"),
                "fold": F.pmod(F.xxhash64(EMPLOYEE_ID), F.lit(_FOLDS)),
            }
        )
    )


def _with_peer_pay(profiles: DataFrame, scratch: Scratch) -> DataFrame:
    """Add ``peer_pay``, an out-of-fold target encoding of the department, shrunk toward 0 for small samples."""
    join_key = F.xxhash64("department_id", "fold").alias("cell")
    fold_stats = profiles.groupBy("department_id", "fold").agg(
        F.zeroifnull(F.sum("label")).alias("total"), F.count("label").alias("labels")
    )

    def sum_out_of_fold(col_name: str) -> Column:
        return F.sum(col_name).over(Window.partitionBy("department_id")) - F.col(
            col_name
        )

    peer_pay = fold_stats.select(
        join_key,
        (sum_out_of_fold("total") / (sum_out_of_fold("labels") + 1)).alias("peer_pay"),
    )
    return skew_join(
        profiles.select("*", join_key), scratch.keep(peer_pay), "cell", "left"
    )


def expected_salaries(history: DataFrame | Timeline) -> DataFrame:
    """Return each active employee's current department, current salary and expected salary.

    A robust regression predicts log salary from department peer pay, hire date, last transfer date, number of
    department assignments and rehire status. Placeholder dates are treated as missing. To avoid target leakage,
    an employee's own salary is a training label but never contributes to their features, even through the peer
    mean. If no salaries are known, the estimate is 0.
    """
    profiles = _profiles(history)
    scratch = Scratch(profiles.sparkSession)
    profiles, stats = scratch.keep_measured(
        profiles,
        pay=F.avg(log_salary()),
        spread=F.stddev_pop(log_salary()),
        hired=F.avg("hired"),
    )
    output_cols = [EMPLOYEE_ID, "department", "salary"]
    if not stats["spread"]:
        return profiles.select(
            *output_cols,
            F.zeroifnull(F.exp(F.lit(stats["pay"]))).alias("expected_salary"),
        )

    centered_years = (
        F.zeroifnull(F.coalesce(col_name, "hired") - F.lit(stats["hired"]))
        for col_name in ("hired", "last_moved")
    )
    features = F.array(
        F.col("peer_pay"),
        *(F.asinh(year / _YEAR_SCALE) for year in centered_years),
        F.log("postings"),
        F.col("has_returned").cast("double"),
    )
    labeled_df = profiles.withColumn("label", log_salary() - stats["pay"])
    features_df = _with_peer_pay(labeled_df, scratch).withColumn(
        "features", array_to_vector(features)
    )
    expected_salary = F.exp(stats["pay"] + F.col("prediction"))
    model = _robust_fit(features_df.dropna(subset="label"))
    return model.transform(features_df).select(
        *output_cols, F.round(expected_salary, 2).alias("expected_salary")
    )


def _robust_fit(train_df: DataFrame) -> LinearRegressionModel:
    """Fit a model by iteratively reweighted least squares. Each fit takes one pass over the training data."""
    regression = LinearRegression(regParam=1e-4, solver="normal", weightCol="weight")
    model = regression.fit(train_df.withColumn("weight", F.lit(1.0)))
    weight = _HUBER_ERROR / F.greatest(
        F.abs(F.col("label") - F.col("prediction")), F.lit(_HUBER_ERROR)
    )
    for _ in range(_REFITS):
        model = regression.fit(
            model.transform(train_df).select(
                "features", "label", weight.alias("weight")
            )
        )
    return model
