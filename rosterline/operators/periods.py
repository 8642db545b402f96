"""Operations on validity periods: merging them, diffing two histories, and converting them back to events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.operators.history import to_entity_timeline
from rosterline.operators.skew import Slices
from rosterline.operators.staging import keep_greatest
from rosterline.operators.timeline import (
    Timeline,
    following,
    overall_sum,
    previous,
    running_sum,
)
from rosterline.schemas import EMPLOYEES, ChangeLog


def merge_unchanged_periods(
    history: DataFrame | Timeline, log: ChangeLog = EMPLOYEES
) -> DataFrame:
    """Merge consecutive periods with the same state into one row; ``periods`` is the number merged."""
    state = F.struct(*log.attributes, "is_active")
    runs = (
        to_entity_timeline(history, log)
        .scan(
            _before=previous(state),
            _number=running_sum(F.lit(1)),
            _count=overall_sum(F.lit(1)),
        )
        .where(~state.eqNullSafe(F.col("_before")))
        .scan(valid_to=following("valid_from"), _next_number=following("_number"))
    )
    period_count = F.coalesce("_next_number", F.col("_count") + 1) - F.col("_number")
    return runs.rows.select(
        log.key,
        *log.attributes,
        "is_active",
        "valid_from",
        "valid_to",
        period_count.alias("periods"),
    )


def get_changed_periods(
    before: DataFrame, after: DataFrame, log: ChangeLog = EMPLOYEES
) -> DataFrame:
    """Return the periods that are new or changed since an earlier snapshot of the history, ignoring the watermark.

    ``change_type`` is 'inserted' or 'updated'; the struct ``old`` holds an updated period's previous values.
    """
    join_keys = [log.key, "valid_from"]
    tracked_values = F.struct(*log.attributes, "is_active", "valid_to")
    joined = after.join(
        before.select(*join_keys, tracked_values.alias("old")), join_keys, "left"
    )
    return joined.where(~tracked_values.eqNullSafe(F.col("old"))).select(
        log.key,
        *log.attributes,
        "is_active",
        "valid_from",
        "valid_to",
        F.when(F.col("old").isNull(), "inserted")
        .otherwise("updated")
        .alias("change_type"),
        "old",
    )


def has_key_and_start(log: ChangeLog = EMPLOYEES) -> Column:
    return F.col(log.key).isNotNull() & F.col("valid_from").isNotNull()


def periods_to_events(periods: DataFrame, log: ChangeLog = EMPLOYEES) -> DataFrame:
    """Convert another system's validity periods to the change events that best reproduce them.

    Each period emits an event at its start, which truncates any overlapping period. An active
    period that ends before the next one starts also emits a delete at its end, so gaps become
    inactive periods. Periods with the same key and start are deduplicated, preferring the latest non-null end.
    """
    slices = Slices.plan(periods, log.key, ["valid_from"])
    deduped = keep_greatest(
        periods.where(has_key_and_start(log)),
        ["valid_from", log.key],
        ["valid_to", *log.attributes, "is_active"],
    )
    deduped = Timeline.of(deduped, log.key, ["valid_from"], slices).scan(
        _previous_start=previous("valid_from"), _next_start=following("valid_from")
    )
    start = F.col("valid_from")
    end = F.col("valid_to")
    next_start = F.col("_next_start")
    is_inactive = F.col("is_active").eqNullSafe(False)
    has_gap_after = (
        ~is_inactive & (end > start) & (next_start.isNull() | (end < next_start))
    )
    start_flags = F.when(has_gap_after, F.lit([True, False])).otherwise(F.lit([True]))
    is_start = F.col("_at_start")
    operation = F.when(~is_start | is_inactive, log.delete_operation).when(
        F.col("_previous_start").isNull(), "create"
    )
    return deduped.rows.withColumn("_at_start", F.explode(start_flags)).select(
        log.key,
        *(F.when(is_start, F.col(name)).alias(name) for name in log.attributes),
        operation.otherwise("update").alias(log.operation),
        F.when(is_start, start).otherwise(end).alias(log.time),
    )
