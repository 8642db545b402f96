"""Ad hoc maintenance jobs: late-arriving events, backfills, rollbacks, purges, repartitioning and verification."""

from __future__ import annotations

from dataclasses import asdict
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.functions.time import MICROSECOND, moment
from rosterline.operators.periods import (
    has_key_and_start,
    periods_to_events,
    get_changed_periods,
)
from rosterline.operators.skew import KeySet
from rosterline.operators.staging import is_usable, stage_events
from rosterline.plans.refresh import refresh
from rosterline.plans.warehouse import HISTORY, Partitioning, Warehouse
from rosterline.quality.data_tests import Verdict, count_failures, same_rows, unique
from rosterline.quality.integrity import unbroken_periods
from rosterline.session import side_by_side
from rosterline.sources.raw_log import RawLog
from rosterline.sources.scratch import Scratch
from rosterline.sources.table import ParquetTable


def load_late_events(
    warehouse: Warehouse,
    raw_log: RawLog,
    batch: DataFrame,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Append a batch, refresh incrementally, and return the inserted or corrected periods for its entities."""
    with Scratch(warehouse.spark) as scratch:
        keys = KeySet(scratch.keep(batch.select(warehouse.log.key).distinct()))
        history_before = scratch.keep(warehouse.history.read_keys(keys))
        raw_log.append(batch, loaded_at)
        refresh(warehouse, raw_log)
        return Scratch(warehouse.spark).keep(
            get_changed_periods(
                history_before, warehouse.history.read_keys(keys), warehouse.log
            )
        )


def backfill_periods(
    warehouse: Warehouse,
    raw_log: RawLog,
    periods: DataFrame,
    name: str,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Backfill the history from another system's validity periods and return the derived events.

    The events are written to the raw log, so they survive a full refresh. Periods without a key or a start time
    go to the ``rejected_periods`` table. Rerunning a backfill under the same ``name`` adds no rows.
    """
    warehouse.rejected_periods.append(
        periods.where(~has_key_and_start(warehouse.log)), name
    )
    events = Scratch(warehouse.spark).keep(periods_to_events(periods, warehouse.log))
    raw_log.append(events, loaded_at, name)
    refresh(warehouse, raw_log)
    return events


def roll_back_loads(
    warehouse: Warehouse, raw_log: RawLog, start: datetime, end: datetime
) -> int:
    """Roll back the loads ingested in ``[start, end)`` and return the number of entities recomputed.

    Versions overwritten by those loads are restored. The raw log is modified last, so an interrupted
    rollback can still identify the affected entities on retry.
    """
    _require_tables(
        raw_log.table,
        warehouse.quarantine,
        warehouse.staging,
        *warehouse.marts.values(),
    )
    warehouse.require_same_feed(raw_log.log)
    warehouse.mend_marts()
    log = warehouse.log
    in_rollback_range = (F.col(log.arrival) >= moment(start)) & (
        F.col(log.arrival) < moment(end)
    )
    with Scratch(warehouse.spark) as scratch:
        affected_df = raw_log.read(
            after=start - MICROSECOND, until=end - MICROSECOND
        ).where(is_usable(log))
        keys = KeySet(scratch.keep(affected_df.select(log.key).distinct()))
        # Exclude loads that are not yet staged, or the watermark would advance past their other rows.
        remaining_df = _read_raw_to_watermark(warehouse, raw_log).where(
            ~in_rollback_range
        )
        events = scratch.keep(stage_events(keys.matching(remaining_df), log))
        side_by_side(
            warehouse.spark,
            lambda: warehouse.staging.replace_keys(keys, events),
            lambda: warehouse.recompute(keys, events, withdrawn=True),
            lambda: warehouse.quarantine.delete_where(in_rollback_range),
        )
    raw_log.table.delete_where(in_rollback_range)
    return keys.count


def purge_deleted_entities(
    warehouse: Warehouse, raw_log: RawLog, deleted_before: datetime
) -> int:
    """Hard-delete entities whose last event is a delete before the retention cutoff, and return their count.

    The tables are refreshed first, so an employee whose rehire has already been ingested is not purged.
    The current state determines what to purge and is modified last, so a retry completes an interrupted purge.
    """
    _require_tables(raw_log.table)
    refresh(warehouse, raw_log)
    expired_df = warehouse.current_state.read().where(
        ~F.col("is_active") & (F.col("effective_as_of") < moment(deleted_before))
    )
    error_tables = [
        warehouse.quarantine,
        warehouse.rejected_periods,
        warehouse.test_failures,
    ]
    tables = [
        raw_log.table,
        *error_tables,
        warehouse.staging,
        *warehouse.marts.values(),
    ]
    tables_to_purge_first = [
        table
        for table in tables
        if table is not warehouse.current_state and table.exists()
    ]
    with Scratch(warehouse.spark) as scratch:
        keys = KeySet(scratch.keep(expired_df.select(warehouse.log.key)))
        side_by_side(
            warehouse.spark,
            *(partial(table.delete_keys, keys) for table in tables_to_purge_first),
        )
        warehouse.current_state.delete_keys(keys)
    return keys.count


def relayout(warehouse: Warehouse, partitioning: Partitioning = Partitioning()) -> None:
    """Repartition staging and the marts and compact their small files, without reading the raw log.

    Rows, schemas and watermarks are unchanged, and later runs and lookups use the new layout. A retry
    completes an interrupted job.
    """
    _require_tables(warehouse.staging, *warehouse.marts.values())
    warehouse.mend_marts()
    log = warehouse.log
    staging_bytes = warehouse.staging.size()
    layouts = {
        table: mart.layout(log, staging_bytes, partitioning.buckets)
        for mart, table in warehouse.marts.items()
    }
    layouts[warehouse.staging] = partitioning.staging_layout(log, staging_bytes)
    warehouse.partitioning = partitioning
    warehouse.remember(partitioning=asdict(partitioning))
    up_to_date_marts = warehouse.current_marts()
    side_by_side(
        warehouse.spark,
        *(partial(table.relayout, layout) for table, layout in layouts.items()),
    )
    # No rows changed, so mark these marts as current to avoid a full scan of staging on the next run.
    version = warehouse.staging.version()
    for mart in up_to_date_marts:
        warehouse.marts[mart].mark_current(version)


def verify(warehouse: Warehouse, raw_log: RawLog) -> Verdict:
    """Check for drift caused by merges: keys must be unique, periods contiguous, and tables equal to a rebuild.

    This costs about as much as a full run but writes nothing. Loads that are not yet staged are excluded.
    """
    log = warehouse.log
    staging_df = warehouse.staging.read()
    suite = {
        "staging": [
            unique(log.key, log.time),
            same_rows(stage_events(_read_raw_to_watermark(warehouse, raw_log), log)),
        ]
    }
    for mart in warehouse.marts:
        suite[mart.name] = [
            unique(log.key, *mart.row_key),
            same_rows(mart.build(staging_df, log)),
        ]
    if HISTORY in warehouse.marts:
        suite[HISTORY.name].append(unbroken_periods(log))
    return Verdict.of(count_failures(warehouse.read_models(), suite))


def _read_raw_to_watermark(warehouse: Warehouse, raw_log: RawLog) -> DataFrame:
    """Read the raw rows up to the staging watermark."""
    watermark = warehouse.watermark()
    return raw_log.read(until=watermark) if watermark else raw_log.read().limit(0)


def _require_tables(*tables: ParquetTable) -> None:
    """Fail fast, before any data is modified, if a required table is missing."""
    missing = [table.path for table in tables if not table.exists()]
    if missing:
        raise FileNotFoundError(
            f"there is no table to delete rows from at {', '.join(missing)}"
        )
