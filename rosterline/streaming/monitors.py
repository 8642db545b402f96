"""Streaming data quality metrics and alerts for the feed."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterline.functions.time import WEEK, moment
from rosterline.operators.skew import KeySet
from rosterline.operators.staging import is_usable
from rosterline.quality.feed import find_out_of_order_events
from rosterline.schemas import EMPLOYEES, ChangeLog
from rosterline.sources.layout import MIN_BUCKETS, Layout
from rosterline.sources.table import ParquetTable
from rosterline.streaming.batches import MicroBatch, for_each_batch


def compute_feed_health(
    raw: DataFrame,
    log: ChangeLog = EMPLOYEES,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
    lateness_threshold: timedelta = WEEK,
) -> DataFrame:
    """Count total rows, invalid rows, partial updates and late rows per sliding window of arrival time."""
    return (
        raw.groupBy(F.window(log.arrival, window_duration, slide_duration))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~is_usable(log)).alias("missing_keys"),
            F.count_if(
                ~F.lower(log.operation).isin(*log.operations).eqNullSafe(True)
            ).alias("bad_operations"),
            F.count_if(
                F.array_max(F.array(*(F.isnull(name) for name in log.attributes)))
            ).alias("partial_rows"),
            F.count_if(
                F.col(log.arrival) - F.col(log.time) > F.lit(lateness_threshold)
            ).alias("late_rows"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "*",
        )
        .drop("window")
    )


def monitor_feed(
    raw: DataFrame,
    windows: ParquetTable,
    checkpoint: str,
    interval: str | None = None,
    log: ChangeLog = EMPLOYEES,
) -> StreamingQuery:
    """Upsert :func:`compute_feed_health` metrics, including open windows. State is one row of counts per window."""

    def upsert_metrics(batch: MicroBatch) -> None:
        metrics_df = batch.scratch.keep(batch.rows)
        if windows.exists():
            windows.merge_prepared(metrics_df, on=metrics_df.select("window_start"))
        else:
            windows.replace(
                metrics_df, Layout.by_time("window_start", ["window_start"], "year")
            )

    return for_each_batch(
        compute_feed_health(raw, log),
        upsert_metrics,
        checkpoint,
        interval,
        output_mode="update",
    )


def alert_out_of_order(
    raw: DataFrame,
    alerts: ParquetTable,
    latest_times: ParquetTable,
    checkpoint: str,
    interval: str | None = None,
    log: ChangeLog = EMPLOYEES,
    buckets: int = MIN_BUCKETS,
) -> StreamingQuery:
    """Append an alert for each event that arrives after a newer event for the same entity.

    Args:
        raw: Input stream, which must deliver complete loads in arrival order.
        latest_times: State table with the maximum event time seen for each entity.
        buckets: Initial bucket count of the state table. Increases as the table grows.
    """

    def process_batch(batch: MicroBatch) -> None:
        events_df = batch.scratch.keep(
            batch.rows.where(is_usable(log)).select(log.key, log.time, log.arrival)
        )
        has_state = latest_times.exists()
        if has_state:
            keys = KeySet(batch.scratch.keep(events_df.select(log.key).distinct()))
            previous_state_df = batch.scratch.keep(latest_times.read_keys(keys))
            events_df = events_df.unionByName(
                previous_state_df.withColumn(log.arrival, moment(datetime.min))
            )
        # Write alerts before updating state, so a replay skips them even if the state has already advanced.
        alerts.append(find_out_of_order_events(events_df, log), batch.name)
        new_state_df = events_df.groupBy(log.key).agg(F.max(log.time).alias(log.time))
        if has_state:
            latest_times.replace_keys(keys, new_state_df, deletes=False)
        else:
            latest_times.replace(new_state_df, Layout.by_key(log.key, buckets))
        latest_times.grow_buckets()

    return for_each_batch(raw, process_batch, checkpoint, interval)
