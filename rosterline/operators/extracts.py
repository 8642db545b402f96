"""Derive change events from full extracts of a source system, and reconcile a history against the extracts.

An extract is the set of rows that share an ``extracted_at``. Extracts run on a schedule, so there are few of them
regardless of their size, and an entity appears at most once in each after deduplication.
"""

from __future__ import annotations

from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterline.functions.time import moment
from rosterline.operators.staging import keep_greatest
from rosterline.schemas import EMPLOYEES, ChangeLog

EXTRACTED_AT = "extracted_at"


def is_valid_extract_row(log: ChangeLog = EMPLOYEES) -> Column:
    """Check that a row has a non-null key and extract timestamp."""
    return F.col(log.key).isNotNull() & F.col(EXTRACTED_AT).isNotNull()


def extract_times(extracts: DataFrame, log: ChangeLog = EMPLOYEES) -> list[datetime]:
    """Return the sorted timestamps of extracts with at least one valid row."""
    return sorted(
        time
        for (time,) in extracts.where(is_valid_extract_row(log))
        .select(EXTRACTED_AT)
        .distinct()
        .collect()
    )


def deduplicate_extracts(extracts: DataFrame, log: ChangeLog = EMPLOYEES) -> DataFrame:
    """Keep the row with the greatest attribute values per extract and entity. Nulls sort lowest."""
    df = extracts.where(is_valid_extract_row(log)).select(
        EXTRACTED_AT, log.key, *log.attributes
    )
    return keep_greatest(df, [log.key, EXTRACTED_AT], log.attributes)


def changes_between_extracts(
    extracts: DataFrame,
    times: list[datetime],
    prior_state: DataFrame | None = None,
    log: ChangeLog = EMPLOYEES,
) -> DataFrame:
    """Derive change events such that exactly the entities in each extract are active at its timestamp.

    An entity's first appearance is a create. A later one is an update if it follows an absence or has a new
    non-null value. The first extract missing the entity produces a delete that repeats its last extracted row.

    Args:
        times: the result of :func:`extract_times`.
        prior_state: one row per entity from older extracts not in ``extracts``, with its last known attributes.
    """
    next_times = F.create_map(
        *(moment(time) for pair in pairwise(times) for time in pair)
    )
    next_extract = next_times.cast("map<timestamp_ntz, timestamp_ntz>")[
        F.col(EXTRACTED_AT)
    ]
    df = deduplicate_extracts(extracts, log)
    if prior_state is not None:
        df = df.unionByName(
            prior_state.select(log.key, *log.attributes), allowMissingColumns=True
        )
    entity_window = Window.partitionBy(log.key).orderBy(F.asc_nulls_first(EXTRACTED_AT))
    prior_window = entity_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_values = F.struct(
        *(
            F.last(name, ignorenulls=True).over(prior_window).alias(name)
            for name in log.attributes
        )
    )
    absent_before = (
        ~F.lag(next_extract).over(entity_window).eqNullSafe(F.col(EXTRACTED_AT))
    )
    absent_after = ~F.lead(EXTRACTED_AT).over(entity_window).eqNullSafe(next_extract)
    changed = _contradicts(F.struct(*log.attributes), prior_values, log)
    upsert_op = F.when(F.row_number().over(entity_window) == 1, "create").when(
        absent_before | changed, "update"
    )
    events = [
        F.struct(operation.alias(log.operation), time.alias(log.time))
        for operation, time in (
            (upsert_op, F.col(EXTRACTED_AT)),
            (F.when(absent_after, log.delete_operation), next_extract),
        )
    ]
    candidates = df.withColumn("_events", F.array(*events)).select(
        log.key, *log.attributes, F.inline("_events")
    )
    return candidates.dropna(subset=[log.operation, log.time])


def reconcile(
    history: DataFrame, extracts: DataFrame, log: ChangeLog = EMPLOYEES
) -> DataFrame:
    """Return one row per extract and entity where the extract and history differ, with the attributes of both.

    The ``issue`` is 'no_period' or 'inactive' for an extracted entity that is not active in the history at that time,
    'not_listed' for the reverse, and 'different' if the extract has a value that the history lacks or contradicts.
    """
    times = F.array(*map(moment, extract_times(extracts, log))).cast(
        "array<timestamp_ntz>"
    )
    end = F.col("valid_to")
    extract_row = F.col("extract")
    period = F.col("history")
    covered_times = F.filter(
        times,
        lambda time: (F.col("valid_from") <= time) & (end.isNull() | (time < end)),
    )
    periods = history.select(
        F.explode(covered_times).alias(EXTRACTED_AT),
        log.key,
        F.struct(*log.attributes, "is_active").alias("history"),
    )
    extracted = deduplicate_extracts(extracts, log).select(
        EXTRACTED_AT, log.key, F.struct(*log.attributes).alias("extract")
    )
    active = period["is_active"].eqNullSafe(True)
    issue = (
        F.when(extract_row.isNull(), F.when(active, "not_listed"))
        .when(period.isNull(), "no_period")
        .when(~active, "inactive")
        .when(_contradicts(extract_row, period, log), "different")
    )
    value_cols = (
        F.col(side)[name].alias(f"{side}_{name}")
        for name in log.attributes
        for side in ("extract", "history")
    )
    joined = extracted.join(periods, [log.key, EXTRACTED_AT], "full")
    return joined.select(
        EXTRACTED_AT, log.key, issue.alias("issue"), *value_cols
    ).dropna(subset="issue")


def _contradicts(extract_row: Column, state: Column, log: ChangeLog) -> Column:
    """Check whether any non-null attribute of the extract row differs from the state."""
    diffs = (
        extract_row[name].isNotNull() & ~extract_row[name].eqNullSafe(state[name])
        for name in log.attributes
    )
    return F.array_max(F.array(*diffs))
