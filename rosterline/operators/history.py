"""Build the SCD Type 2 history and the current state from staged events."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from rosterline.functions.time import MICROSECOND, moment, since_epoch
from rosterline.operators.skew import Slices, sort_key
from rosterline.operators.staging import stage_events, get_valid_events
from rosterline.operators.timeline import Timeline, following, last_known, overall_max
from rosterline.schemas import EMPLOYEES, STAGED_INGESTION_TIME, ChangeLog

# Default watermark for an entity that a mart has not processed yet.
NEVER_PROCESSED = datetime(1900, 1, 1)

# Column holding the number of events a row represents.
EVENTS = "_events"


def is_active(log: ChangeLog = EMPLOYEES) -> Column:
    """Return whether the entity is active after a staged event: true unless it is a delete, null for a null operation."""
    return F.col(log.operation) != log.delete_operation


def valid_during(start: datetime, end: datetime) -> Column:
    """Return whether a period overlaps an inclusive range. ``valid_to`` is exclusive, and null means open-ended."""
    return (F.col("valid_from") <= moment(end)) & (
        F.isnull("valid_to") | (F.col("valid_to") > moment(start))
    )


def valid_at(as_of: datetime) -> Column:
    """Return whether a period is valid at the given time."""
    return valid_during(as_of, as_of)


def forward_fill(
    staged: DataFrame, log: ChangeLog = EMPLOYEES, slices: Slices | None = None
) -> DataFrame:
    """Fill null attributes in partial updates with the entity's last non-null value, including across deletes."""
    events = Timeline.of(staged, log.key, [log.time], slices)
    filled = events.scan(**{name: last_known(name) for name in log.attributes})
    return filled.rows.select(
        log.key, log.time, log.operation, log.arrival, *log.attributes
    )


def build_history(
    staged: DataFrame, log: ChangeLog = EMPLOYEES, slices: Slices | None = None
) -> DataFrame:
    """Build one period per staged event, with forward-filled attributes, valid until the entity's next event."""
    return _periods(Timeline.of(staged, log.key, [log.time], slices), log).rows


def _periods(events: Timeline, log: ChangeLog) -> Timeline:
    periods = events.scan(
        **{name: last_known(name) for name in log.attributes},
        **{
            "valid_to": following(log.time),
            STAGED_INGESTION_TIME: overall_max(log.arrival),
        },
    )
    return periods.select(
        ["valid_from"],
        log.key,
        *log.attributes,
        is_active(log).alias("is_active"),
        F.col(log.time).alias("valid_from"),
        "valid_to",
        STAGED_INGESTION_TIME,
    )


def build_current_state(staged: DataFrame, log: ChangeLog = EMPLOYEES) -> DataFrame:
    """Build one row per entity, including deleted ones, with its latest non-null attributes by event time.

    Uses an aggregation instead of a window, so each task pre-aggregates its rows for a hot key into one.
    """
    order_expr = sort_key([log.time])
    order_col = F.col("_place")
    if isinstance(staged.schema[log.time].dataType, TimestampNTZType):
        # Each aggregate carries its sort key through the shuffle, and a long is a quarter of the struct's size.
        order_expr = F.coalesce(since_epoch(log.time, MICROSECOND), F.lit(2**63 - 1))
    return (
        staged.withColumn("_place", order_expr)
        .groupBy(log.key)
        .agg(
            *(
                F.max_by(name, F.when(F.col(name).isNotNull(), order_col)).alias(name)
                for name in log.attributes
            ),
            F.max_by(log.time, order_col).alias("effective_as_of"),
            F.max_by(is_active(log), order_col).alias("is_active"),
            F.max(log.arrival).alias(STAGED_INGESTION_TIME),
        )
    )


def get_current_state(history: DataFrame, log: ChangeLog = EMPLOYEES) -> DataFrame:
    """Return the current state from the open periods of an up-to-date history."""
    effective_as_of = F.col("valid_from").alias("effective_as_of")
    return history.where(F.isnull("valid_to")).select(
        log.key, *log.attributes, effective_as_of, "is_active", STAGED_INGESTION_TIME
    )


def plan_log_slices(
    raw: DataFrame, log: ChangeLog = EMPLOYEES, small: bool = False
) -> Slices:
    """Plan slices for a log's staged events or history without computing either."""
    return Slices.plan(
        get_valid_events(raw, log), log.key, [log.time], raw.count(), small
    )


def staged_timeline(
    raw: DataFrame,
    log: ChangeLog = EMPLOYEES,
    slices: Slices | None = None,
    for_chain: bool = False,
) -> Timeline:
    """Return each entity's staged events in order. Deduplication shares its shuffle and sort with downstream steps.

    It runs as a separate step only when a single event has enough duplicates to fill a task.
    """
    slices = slices or plan_log_slices(raw, log)
    make_timeline = Timeline.for_chain if for_chain else Timeline.of
    if slices.flooded:
        return make_timeline(stage_events(raw, log), log.key, [log.time], slices)
    return make_timeline(
        get_valid_events(raw, log), log.key, [log.time], slices
    ).keep_greatest(log.precedence)


def history_of_log(
    raw: DataFrame, log: ChangeLog = EMPLOYEES, slices: Slices | None = None
) -> DataFrame:
    """Build the history directly from a raw log, without materializing staging."""
    return _periods(staged_timeline(raw, log, slices), log).rows


def history_timeline(raw: DataFrame, log: ChangeLog = EMPLOYEES) -> Timeline:
    """Build the history as an ordered timeline, so downstream reports need no extra shuffle or scan of the log."""
    return _periods(staged_timeline(raw, log, for_chain=True), log)


def to_entity_timeline(
    history: DataFrame | Timeline, log: ChangeLog = EMPLOYEES
) -> Timeline:
    """Return each entity's periods in chronological order."""
    return (
        history
        if isinstance(history, Timeline)
        else Timeline.for_chain(history, log.key, ["valid_from"])
    )


def current_state_of_log(
    raw: DataFrame, log: ChangeLog = EMPLOYEES, slices: Slices | None = None
) -> DataFrame:
    """Build the current state directly from a raw log, without materializing staging."""
    return build_current_state(staged_timeline(raw, log, slices).rows, log)


def changed_keys(
    staged: DataFrame, mart: DataFrame, log: ChangeLog = EMPLOYEES
) -> DataFrame:
    """Return the entities whose latest ingestion time in staging is later than their watermark in the mart.

    If either input has the ``EVENTS`` column, its sum per entity is returned too.
    """
    staged = staged.select(log.key, log.arrival, *[EVENTS] * (EVENTS in staged.columns))
    mart = mart.select(
        log.key, STAGED_INGESTION_TIME, *[EVENTS] * (EVENTS in mart.columns)
    )
    combined = staged.unionByName(mart, allowMissingColumns=True)
    counts = [F.sum(EVENTS).alias(EVENTS)] * (EVENTS in combined.columns)
    return (
        combined.groupBy(log.key)
        .agg(
            F.max(log.arrival).alias("staged_ingestion_ts"),
            F.max(STAGED_INGESTION_TIME).alias("mart_ingestion_ts"),
            *counts,
        )
        .where(
            F.col("staged_ingestion_ts")
            > F.coalesce("mart_ingestion_ts", moment(NEVER_PROCESSED))
        )
    )
