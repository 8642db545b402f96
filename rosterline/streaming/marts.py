"""Incremental updates to staging and the marts from a stream of raw rows.

A correction can retract a value and restore an arbitrarily old one, so an entity's state is its full
event history. That state is kept in the staging table, which spreads a hot key across many files and
tasks, whereas a state store would assign it to a single task. When staging is bucketed by key
(see :class:`rosterline.Partitioning`), a batch reads and writes only the buckets of the affected entities.
Bucket counts increase as tables grow, unless a fixed count is configured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rosterline.analytics.workforce import department_totals
from rosterline.operators.sessions import edit_sessions
from rosterline.operators.skew import KeySet
from rosterline.operators.staging import is_usable
from rosterline.plans.warehouse import Mart, Warehouse
from rosterline.quality.feed import get_rejected_rows
from rosterline.session import side_by_side
from rosterline.sources.raw_log import RawLog
from rosterline.sources.schema_sync import conform_to_schema
from rosterline.sources.scratch import Scratch
from rosterline.sources.table import ParquetTable
from rosterline.streaming.batches import MicroBatch, for_each_batch

# Sessionized edits, for inclusion in a warehouse's marts. A late event can extend a session or merge two.
EDIT_SESSIONS = Mart("edit_sessions", edit_sessions, ("first_event_at",))


def apply_batch(warehouse: Warehouse, batch: MicroBatch) -> None:
    """Quarantine a batch's invalid rows, stage its valid rows, and recompute the affected entities in every mart."""
    raw = batch.scratch.keep(batch.rows)
    side_by_side(
        warehouse.spark,
        lambda: _update_models(warehouse, raw, batch.scratch),
        lambda: warehouse.quarantine.append(
            get_rejected_rows(raw, warehouse.log), batch.name
        ),
    )


def _update_models(warehouse: Warehouse, raw: DataFrame, scratch: Scratch) -> None:
    warehouse.mend_marts()
    if any(table.exists() for table in warehouse.marts.values()):
        # Batches may be out of arrival order, so the marts' progress column cannot identify changed keys.
        changed_keys_df = (
            raw.where(is_usable(warehouse.log)).select(warehouse.log.key).distinct()
        )
        keys, _ = side_by_side(
            warehouse.spark,
            lambda: KeySet(scratch.keep(changed_keys_df)),
            lambda: warehouse.merge_into_staging(raw),
        )
        events_df = warehouse.staging.read_keys(keys)
        # Materializing only helps if selecting the events requires a shuffle and a mart reads them more than once.
        if not keys.is_broadcast and any(mart.per_event for mart in warehouse.marts):
            events_df = scratch.keep(events_df)
        warehouse.recompute(keys, events_df)
    else:
        warehouse.merge_into_staging(raw)
        warehouse.for_each_mart(warehouse.rebuild_mart)
    if warehouse.partitioning.buckets is None:
        side_by_side(
            warehouse.spark,
            *(
                table.grow_buckets
                for table in (warehouse.staging, *warehouse.marts.values())
            ),
        )


def maintain_warehouse(
    raw: DataFrame, warehouse: Warehouse, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update a warehouse to match a full rebuild, regardless of batch boundaries or row order."""
    return for_each_batch(
        raw, lambda batch: apply_batch(warehouse, batch), checkpoint, interval
    )


def stream_from_raw_log(
    raw: RawLog, warehouse: Warehouse, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update a warehouse from loads appended to a raw table.

    A purge or rollback rewrites files in the raw table, so their rows are emitted again. Merging them is a no-op,
    and the quarantine deduplicates them by arrival time. Stop the stream during a purge or rollback, because
    tables do not support concurrent writers.
    """
    warehouse.require_same_feed(raw.log)

    def process_batch(batch: MicroBatch) -> None:
        batch_df = batch.scratch.keep(batch.rows)
        side_by_side(
            warehouse.spark,
            lambda: _update_models(warehouse, batch_df, batch.scratch),
            lambda: warehouse.quarantine_new_loads(batch_df),
        )

    return for_each_batch(
        conform_to_schema(raw.table.watch(), raw.log.schema),
        process_batch,
        checkpoint,
        interval,
    )


def maintain_department_totals(
    raw: DataFrame,
    warehouse: Warehouse,
    totals: ParquetTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Update a warehouse that has a current-state mart, and refresh department totals after each batch.

    The totals are fully recomputed from three columns of the current state. This reads less data than the
    preceding upsert and, unlike applying deltas, cannot drift when a batch is replayed.
    """

    def process_batch(batch: MicroBatch) -> None:
        apply_batch(warehouse, batch)
        totals.replace(department_totals(warehouse.current_state.read()))

    return for_each_batch(raw, process_batch, checkpoint, interval)
