"""Stage the raw log: cast types, lowercase the operation, and deduplicate by entity and event time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from rosterline.functions.time import MICROSECOND, moment
from rosterline.operators.skew import TASK_GROUP
from rosterline.schemas import EMPLOYEES, ChangeLog


def is_usable(log: ChangeLog = EMPLOYEES) -> Column:
    """Return whether a raw row has a non-null key and event time."""
    return F.col(log.key).isNotNull() & F.col(log.time).isNotNull()


def filter_by_ingestion_time(
    raw: DataFrame,
    after: datetime | None = None,
    until: datetime | None = None,
    log: ChangeLog = EMPLOYEES,
) -> DataFrame:
    """Return the rows with an ingestion time in ``(after, until]``; None leaves that side unbounded."""
    if after is not None:
        raw = raw.where(F.col(log.arrival) > moment(after))
    if until is not None:
        raw = raw.where(F.col(log.arrival) <= moment(until))
    return raw


def _cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Cast with SQL warehouse semantics: round fractions to the nearest integer and convert timestamps to NTZ in UTC."""
    if isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        return F.round(value).cast(target_type)
    if isinstance(source_type, TimestampType) and isinstance(
        target_type, TimestampNTZType
    ):
        return moment(datetime(1970, 1, 1)) + F.unix_micros(value) * F.lit(MICROSECOND)
    return value.cast(target_type)


def clean_events(raw: DataFrame, log: ChangeLog = EMPLOYEES) -> DataFrame:
    """Cast to the log's schema and lowercase the operation. Strings are not trimmed and nulls are preserved."""
    source_types = {field.name: field.dataType for field in raw.schema}
    casts = {
        field.name: _cast(F.col(field.name), source_types[field.name], field.dataType)
        for field in log.schema
        if source_types[field.name] != field.dataType
    }
    return (
        raw.select(*log.schema.names)
        .withColumns(casts)
        .withColumn(log.operation, F.lower(log.operation))
    )


def get_valid_events(raw: DataFrame, log: ChangeLog = EMPLOYEES) -> DataFrame:
    """Return the cleaned rows that are valid for staging, including all versions of each event."""
    return clean_events(raw, log).where(is_usable(log))


def keep_greatest(
    df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``partition_cols``, keeping the first full row by ``order_cols`` descending with nulls last.

    Spark also applies the top-1 limit before the shuffle, so each task emits a single row even for a heavily
    duplicated group. Sorting is fastest when the most selective partition column comes first.
    """
    window = Window.partitionBy(*partition_cols).orderBy(
        *map(F.desc_nulls_last, order_cols)
    )
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def winning_versions(events: DataFrame, log: ChangeLog = EMPLOYEES) -> DataFrame:
    """Keep the last ingested version of each cleaned event, breaking ties within a load by the greatest values.

    Rows that are already partitioned by ``TASK_GROUP`` are not shuffled again.
    """
    return keep_greatest(
        events,
        [log.time, log.key, *[TASK_GROUP] * (TASK_GROUP in events.columns)],
        log.precedence,
    )


def stage_events(raw: DataFrame, log: ChangeLog = EMPLOYEES) -> DataFrame:
    """Clean, filter and deduplicate a raw log for staging. Null attributes are kept and forward-filled downstream."""
    return winning_versions(get_valid_events(raw, log), log)
