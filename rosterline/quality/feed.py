"""Raw feed audits: invalid rows, duplicates, load metrics, late arrivals and invalid event sequences."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterline.functions.time import DAY, SECOND, WEEK, elapsed, month_start
from rosterline.operators.history import staged_timeline
from rosterline.operators.skew import KeySet, Slices
from rosterline.operators.staging import is_usable, get_valid_events
from rosterline.operators.timeline import Timeline, previous, running_max
from rosterline.schemas import EMPLOYEES, ChangeLog
from rosterline.sources.scratch import Scratch


def find_rule_violations(raw: DataFrame, log: ChangeLog = EMPLOYEES) -> DataFrame:
    """Return the raw rows that violate a staging rule, with their original values and the ``reasons``.

    ``blocked`` rows have a null key or business time and are excluded from staging; the others are still staged.
    """
    rules = {
        f"null_{log.key}": F.col(log.key).isNull(),
        "null_time": F.col(log.time).isNull(),
        "null_operation": F.col(log.operation).isNull(),
        "unknown_operation": ~F.lower(log.operation).isin(*log.operations),
    }
    reasons = F.concat_ws(
        ",", *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    violations = raw.where(
        reduce(lambda acc, condition: acc | condition, rules.values())
    )
    return violations.withColumns({"reasons": reasons, "blocked": ~is_usable(log)})


def get_rejected_rows(raw: DataFrame, log: ChangeLog = EMPLOYEES) -> DataFrame:
    """Return the raw rows that cannot be staged, with their ``reasons``."""
    return find_rule_violations(raw.where(~is_usable(log)), log).drop("blocked")


def _find_duplicate_candidates(events: DataFrame, log: ChangeLog) -> DataFrame:
    """Prefilter to rows with a duplicated event key hash, so the other rows skip the wider shuffles downstream."""
    scratch = Scratch(events.sparkSession)
    hashed = events.withColumn("_event", F.xxhash64(log.key, log.time))
    duplicate_hashes = KeySet(
        scratch.keep(
            hashed.groupBy("_event").count().where("count > 1").select("_event")
        )
    )
    return scratch.keep(duplicate_hashes.matching(hashed).drop("_event"))


def find_duplicate_events(raw: DataFrame, log: ChangeLog = EMPLOYEES) -> DataFrame:
    """Return the events that were ingested more than once.

    A single version indicates harmless redelivery; multiple versions indicate corrections. ``tied`` means
    the latest load has conflicting versions, which ingestion time alone cannot resolve.
    """
    version = F.col("version")
    last_ingestion_time = F.col("last")
    candidates = _find_duplicate_candidates(get_valid_events(raw, log), log)
    versions = candidates.groupBy(
        log.time, log.key, F.struct(*log.precedence[1:]).alias("version")
    ).agg(
        F.count("*").alias("copies"),
        F.min(log.arrival).alias("first"),
        F.max(log.arrival).alias("last"),
    )
    by_last_load = versions.groupBy(log.time, log.key, last_ingestion_time).agg(
        F.sum("copies").alias("copies"),
        F.count(version).alias("versions"),
        F.min("first").alias("first"),
    )
    loads = candidates.select(log.time, log.key, log.arrival).distinct()
    return (
        by_last_load.unionByName(loads, allowMissingColumns=True)
        .groupBy(log.key, log.time)
        .agg(
            F.sum("copies").alias("copies"),
            F.count(log.arrival).alias("loads"),
            F.sum("versions").alias("versions"),
            F.min("first").alias("first_ingestion_ts"),
            F.max(last_ingestion_time).alias("last_ingestion_ts"),
            (F.max_by("versions", last_ingestion_time) > 1).alias("tied"),
        )
        .where(F.col("copies") > 1)
    )


def audit_loads(raw: DataFrame, log: ChangeLog = EMPLOYEES) -> DataFrame:
    """Return one row per load with the number of rows received and their effect on staging."""
    is_valid = is_usable(log)

    def is_first_load(*columns: str) -> Column:
        """Flag the earliest load containing these values. Each window partition has at most one row per load."""
        return F.col(log.arrival) == F.min(log.arrival).over(
            Window.partitionBy(*columns)
        )

    event_loads = (
        raw.groupBy(log.time, log.key, log.arrival)
        .count()
        .withColumn("new", is_first_load(log.time, log.key))
    )
    entity_loads = event_loads.groupBy(
        F.when(is_valid, F.col(log.key)).alias("who"), log.arrival
    ).agg(
        F.sum("count").alias("rows"),
        F.count_if(is_valid).alias("events"),
        F.count_if(is_valid & F.col("new")).alias("new"),
    )
    return (
        entity_loads.withColumn("newcomer", F.when(is_first_load("who"), F.col("who")))
        .groupBy(log.arrival)
        .agg(
            F.sum("rows").alias("rows_received"),
            F.sum(F.when(F.isnull("who"), F.col("rows")).otherwise(0)).alias(
                "rows_rejected"
            ),
            F.sum("new").alias("events_inserted"),
            F.sum(F.col("events") - F.col("new")).alias("events_overwritten"),
            F.count("who").alias("employees_touched"),
            F.count("newcomer").alias("employees_new"),
        )
    )


def summarise_arrival_lags(raw: DataFrame, log: ChangeLog = EMPLOYEES) -> DataFrame:
    """Aggregate rows by ingestion month and by the lag between business time and ingestion time.

    The 'beyond_week' band holds the rows that a seven-day lookback on business time would miss.
    """
    lag = F.col(log.arrival) - F.col(log.time)
    band = (
        F.when(F.col(log.arrival) < F.col(log.time), "early")
        .when(lag <= F.lit(DAY), "within_day")
        .when(lag <= F.lit(WEEK), "within_week")
        .otherwise("beyond_week")
    )
    band_stats = (
        raw.where(is_usable(log))
        .groupBy(month_start(log.arrival).alias("arrival_month"), band.alias("band"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(log.key).alias("employees"),
            F.max(elapsed(log.time, log.arrival, SECOND)).alias("max_lag_seconds"),
        )
    )
    return band_stats.withColumn(
        "share",
        F.col("row_count")
        / F.sum("row_count").over(Window.partitionBy("arrival_month")),
    )


def find_lifecycle_issues(raw: DataFrame, log: ChangeLog = EMPLOYEES) -> DataFrame:
    """Return staged events that violate the entity lifecycle: no initial create, or a repeated create or delete."""
    events = staged_timeline(raw, log).scan(
        previous_operation=previous(log.operation), previous_time=previous(log.time)
    )
    is_first = F.col("previous_time").isNull()
    is_create = F.col(log.operation).eqNullSafe("create")
    is_delete = F.col(log.operation).eqNullSafe(log.delete_operation)
    was_deleted = F.col("previous_operation").eqNullSafe(log.delete_operation)
    issue = (
        F.when(is_first & ~is_create, "no_create")
        .when(~is_first & is_create & ~was_deleted, "repeated_create")
        .when(is_delete & was_deleted, "repeated_delete")
    )
    return events.rows.select(
        log.key,
        log.time,
        issue.alias("issue"),
        F.col(log.operation).alias("operation"),
        "previous_operation",
        "previous_time",
    ).dropna(subset="issue")


def find_out_of_order_events(raw: DataFrame, log: ChangeLog = EMPLOYEES) -> DataFrame:
    """Return each event arrival for which an earlier load already had a newer event for the same entity."""
    arrivals = raw.where(is_usable(log)).select(log.key, log.time, log.arrival)
    # Each load is sorted by business time, so a running maximum above a row's own time comes from an earlier load.
    order_by = [log.arrival, log.time]
    timeline = Timeline.of(
        arrivals.distinct(), log.key, order_by, Slices.plan(arrivals, log.key, order_by)
    )
    return (
        timeline.scan(latest_time_seen=running_max(log.time))
        .where(F.col(log.time) < F.col("latest_time_seen"))
        .rows
    )
