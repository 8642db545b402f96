"""Robust estimates of each department's typical pay, resistant to data entry errors."""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterline.functions.text import label_id
from rosterline.operators.skew import skew_join
from rosterline.sources.scratch import Scratch

# Pseudo-observations added to each department, distributed like the salaries of the whole workforce. The prior
# outweighs one or two observed salaries, which may be entry errors, and loses influence as the department grows.
PRIOR_SALARIES = 4
_PRIOR_POINTS = 32

# Log salaries are binned in steps of one percent, so about 2,300 bins cover salaries of up to ten digits.
_BINS_PER_UNIT = 100

# Interquartile range (IQR) of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def log_salary(salary: Column | str = "salary") -> Column:
    """Return the natural log of the salary, or null if it is null, zero or negative."""
    return F.log(salary)


def _estimate_pay_levels(histogram: DataFrame, workforce_iqr: float) -> DataFrame:
    window = Window.partitionBy("department_id")

    def cumulative_fraction(weight_col: str) -> Column:
        return F.sum(weight_col).over(window.orderBy("bin")) / F.sum(weight_col).over(
            window
        )

    def quantile(cdf_col: str, probability: float) -> Column:
        return (
            F.min(F.when(F.col(cdf_col) >= probability, F.col("bin"))) / _BINS_PER_UNIT
        )

    # Average the IQRs. The blended IQR would also reflect how far the department's pay is from the workforce's.
    count = F.zeroifnull(F.sum("salaries"))
    dept_iqr = F.zeroifnull(quantile("own", 0.75) - quantile("own", 0.25))
    smoothed_iqr = (count * dept_iqr + PRIOR_SALARIES * workforce_iqr) / (
        count + PRIOR_SALARIES
    )
    return (
        histogram.withColumns(
            {
                "own": cumulative_fraction("salaries"),
                "blended": cumulative_fraction("weight"),
            }
        )
        .groupBy("department_id")
        .agg(
            quantile("own", 0.5).alias("own_pay_level"),
            quantile("blended", 0.5).alias("pay_level"),
            (smoothed_iqr / _NORMAL_IQR).alias("pay_spread"),
        )
    )


def _workforce_bins(histogram: DataFrame) -> list[float]:
    """Return the bins at evenly spaced quantiles of all salaries."""
    bin_counts = sorted(
        histogram.dropna(subset="bin").groupBy("bin").sum("salaries").collect()
    )
    if not bin_counts:
        return []
    bins, counts = zip(*bin_counts)
    ranks = list(accumulate(counts))
    return [
        bins[bisect_left(ranks, ranks[-1] * (point + 0.5) / _PRIOR_POINTS)]
        for point in range(_PRIOR_POINTS)
    ]


def with_pay_levels(df: DataFrame, scratch: Scratch) -> DataFrame:
    """Add the department's ``pay_level`` and ``pay_spread`` to materialized rows with a department and a salary.

    These are the median and a robust standard deviation of :func:`log_salary`, over the department's salaries plus
    ``PRIOR_SALARIES`` pseudo-observations from the workforce. ``own_pay_level`` is the median without the prior.
    All three come from a histogram, so they do not depend on partitioning. They are null if no salary is positive.
    """
    keyed = df.withColumn("department_id", label_id("department"))
    binned = keyed.groupBy(
        "department_id", F.rint(log_salary() * _BINS_PER_UNIT).alias("bin")
    )
    histogram = scratch.keep(binned.agg(F.count("*").alias("salaries")))
    bins = _workforce_bins(histogram)
    workforce_iqr = (
        (bins[len(bins) * 3 // 4] - bins[len(bins) // 4]) / _BINS_PER_UNIT
        if bins
        else 0.0
    )
    prior_bins = F.explode(F.array(*map(F.lit, bins)).cast("array<double>"))
    prior = {"bin": prior_bins, "weight": F.lit(PRIOR_SALARIES / _PRIOR_POINTS)}
    observed = histogram.dropna(subset="bin").withColumn("weight", F.col("salaries"))
    blended = observed.unionByName(
        histogram.select("department_id").distinct().withColumns(prior),
        allowMissingColumns=True,
    )
    return skew_join(
        keyed,
        scratch.keep(_estimate_pay_levels(blended, workforce_iqr)),
        "department_id",
        "left",
    )
