"""Sessionize each entity's events by inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterline.functions.time import since_epoch
from rosterline.schemas import EMPLOYEES, ChangeLog


def edit_sessions(
    staged: DataFrame,
    log: ChangeLog = EMPLOYEES,
    gap: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Return one row per session: two or more events of an entity, each at most ``gap`` after the previous one.

    Events in the same ``gap``-sized time bucket always share a session, so they are pre-aggregated.
    The window then processes at most one row per bucket, however many events a hot key has.
    """
    buckets = staged.groupBy(log.key, since_epoch(log.time, gap).alias("cell")).agg(
        F.min(log.time).alias("first"),
        F.max(log.time).alias("last"),
        F.count("*").alias("events"),
    )
    window = Window.partitionBy(log.key).orderBy("cell")
    continues_session = F.col("first") <= F.lag("last").over(window) + F.lit(gap)
    return (
        buckets.withColumn(
            "opens", F.when(continues_session, None).otherwise(F.col("first"))
        )
        .withColumn("first_event_at", F.max("opens").over(window))
        .groupBy(log.key, "first_event_at")
        .agg(F.max("last").alias("last_event_at"), F.sum("events").alias("event_count"))
        .where(F.col("event_count") > 1)
    )
