"""Integrity checks for SCD Type 2 history and consistency checks across the stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.operators.periods import has_key_and_start
from rosterline.operators.skew import Slices
from rosterline.operators.timeline import Timeline, following
from rosterline.quality.data_tests import DataTest
from rosterline.schemas import EMPLOYEES, ChangeLog


def find_history_violations(
    history: DataFrame, log: ChangeLog = EMPLOYEES
) -> DataFrame:
    """Count violations for each entity whose periods are not a contiguous sequence ending in one open period.

    Returns no rows for a valid history. Rows with a null key or ``valid_from`` count only as ``missing_keys``.
    """
    order_by = ["valid_from", "valid_to"]
    start, end, next_start, copies = (
        F.col(name) for name in (*order_by, "next_start", "copies")
    )
    # Count duplicate periods instead of sorting them: every copy but the last is followed by an identical period.
    distinct_periods = history.groupBy(log.key, *order_by).agg(
        F.count("*").alias("copies")
    )
    timeline = Timeline.of(
        distinct_periods, log.key, order_by, Slices.plan(history, log.key, order_by)
    )

    def count_rows_where(condition: Column, weight: Column) -> Column:
        return F.sum(F.when(has_key_and_start(log) & condition, weight).otherwise(0))

    last_copy, other_copies = F.lit(1), copies - 1
    violations = {
        "missing_keys": F.sum(F.when(has_key_and_start(log), 0).otherwise(copies)),
        "repeated_keys": count_rows_where(F.lit(True), other_copies)
        + count_rows_where(next_start == start, last_copy),
        "empty_periods": count_rows_where(end <= start, copies),
        "overlapping_rows": count_rows_where(end.isNull() | (end > start), other_copies)
        + count_rows_where(
            next_start.isNotNull() & (end.isNull() | (end > next_start)), last_copy
        ),
        "gap_rows": count_rows_where(end < start, other_copies)
        + count_rows_where(end < next_start, last_copy),
    }
    counts = {**violations, "open_rows": count_rows_where(end.isNull(), copies)}
    return (
        timeline.scan(next_start=following(start))
        .rows.groupBy(log.key)
        .agg(*(count.alias(name) for name, count in counts.items()))
        .where((F.col("open_rows") != 1) | (F.greatest(*violations) > 0))
    )


def unbroken_periods(log: ChangeLog = EMPLOYEES) -> DataTest:
    """Wrap :func:`find_history_violations` as a data test, with one failure per invalid entity."""
    return DataTest(
        "unbroken_periods",
        ("valid_from", "valid_to"),
        lambda history: find_history_violations(history, log),
    )


def count_rows_per_entity(
    staging: DataFrame,
    history: DataFrame,
    current_state: DataFrame,
    log: ChangeLog = EMPLOYEES,
) -> DataFrame:
    """Return each entity's current row with its counts of staged events, periods and open periods.

    In consistent tables, every entity is in all three, ``staged_rows`` equals ``history_rows`` and ``open_rows`` is 1.
    """
    staging_counts = staging.groupBy(log.key).agg(F.count("*").alias("staged_rows"))
    history_counts = history.groupBy(log.key).agg(
        F.count("*").alias("history_rows"),
        F.count_if(F.col("valid_to").isNull()).alias("open_rows"),
    )
    joined = current_state.join(
        staging_counts.join(history_counts, log.key, "full"), log.key, "full"
    )
    return joined.fillna(0, ["staged_rows", "history_rows", "open_rows"])
