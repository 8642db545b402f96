"""The stored tables derived from one change log, and the steps that write them."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.operators.history import (
    EVENTS,
    build_current_state,
    build_history,
    changed_keys,
)
from rosterline.operators.skew import KeySet, Slices
from rosterline.operators.staging import (
    filter_by_ingestion_time,
    get_valid_events,
    winning_versions,
)
from rosterline.quality.feed import get_rejected_rows
from rosterline.schemas import EMPLOYEES, ChangeLog, employee_log_from_schema
from rosterline.session import side_by_side
from rosterline.sources.files import HadoopFileSystem
from rosterline.sources.layout import Layout, choose_bucket_count, choose_time_grain
from rosterline.sources.scratch import Scratch
from rosterline.sources.table import DerivedTable, ParquetTable


@dataclass(frozen=True)
class Mart:
    """A table in which an entity's rows depend only on that entity's staged events.

    A mart with one row per entity or per event must have the watermark column, and scheduled runs merge into
    it. Marts at any other grain are rebuilt instead, because a new event could remove a row.

    Attributes:
        build: builds the rows from all staged events of a set of entities and the log schema.
        row_key: the columns that uniquely identify a row within an entity.
        per_event: whether the row key is the event time. If so, ``build`` also takes the hot-key slices.
    """

    name: str
    build: Callable[..., DataFrame]
    row_key: tuple[str, ...] = ()
    per_event: bool = False

    @property
    def rows_can_vanish(self) -> bool:
        return bool(self.row_key) and not self.per_event

    def layout(
        self, log: ChangeLog, expected_bytes: int, buckets: int | None = None
    ) -> Layout:
        return Layout.by_key(
            log.key, buckets or choose_bucket_count(expected_bytes), self.row_key
        )

    def rows_of(
        self,
        events: DataFrame,
        log: ChangeLog,
        layout: Layout,
        scratch: Scratch,
        partition_sizes: Counter[str] | None = None,
    ) -> tuple[DataFrame, Slices | None]:
        """Return the mart's rows for these events and the slices, if any, that align them with the write partitioning.

        Args:
            partition_sizes: the event count per partition, or a tight upper bound, if known. Avoids a counting pass.
        """
        if self.rows_can_vanish:
            # Materialize the rows because the layout counts and samples them before writing.
            return scratch.keep(self.build(events, log)), None
        if not self.per_event:
            return self.build(events, log), None
        partition_sizes = partition_sizes or layout.sizes(events)
        slices = Slices.plan(events, log.key, [log.time], partition_sizes.total())
        slices = replace(slices, share=layout.share(log.key, partition_sizes, slices))
        return self.build(events, log, slices), slices


HISTORY = Mart("history", build_history, ("valid_from",), per_event=True)
CURRENT_STATE = Mart("current_state", build_current_state)


@dataclass(frozen=True)
class Partitioning:
    """Partitioning options for building or repartitioning tables. Options left as None are chosen by data size.

    Attributes:
        staging_grain: the business-time granularity of staging partitions: "year", "month" or "day".
        buckets: the number of partitions in each table that is bucketed by key.
        staging_by_key: bucket staging by key, like the marts. Small, frequent batches then read and write only their
            entities' buckets, but staging can no longer be pruned by time range.
    """

    staging_grain: str | None = None
    buckets: int | None = None
    staging_by_key: bool = False

    def staging_layout(self, log: ChangeLog, expected_bytes: int) -> Layout:
        if self.staging_by_key:
            return Layout.by_key(
                log.key, self.buckets or choose_bucket_count(expected_bytes), [log.time]
            )
        return Layout.by_time(
            log.time,
            [log.time, log.key],
            self.staging_grain or choose_time_grain(expected_bytes),
        )


class Warehouse:
    """The staging, quarantine and mart tables stored under ``location``.

    Args:
        log: the log schema, inferred from staging by default. Columns are dropped only if a different one is passed.
        marts: the marts to maintain. They read only staging, never each other.
        partitioning: defaults to the one used when the tables were last built or repartitioned.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        log: ChangeLog | None = None,
        marts: tuple[Mart, ...] = (HISTORY, CURRENT_STATE),
        partitioning: Partitioning | None = None,
    ) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self.staging = self.table("staging")
        self.quarantine = self.table("quarantine")
        self.rejected_periods = self.table("rejected_periods")
        self.test_failures = self.table("test_failures")
        self.marts = {
            mart: DerivedTable(spark, f"{self.location}/{mart.name}") for mart in marts
        }
        self._files, self._settings_file = (
            HadoopFileSystem(spark, self.location),
            f"{self.location}/settings.json",
        )
        self.log = log or (
            employee_log_from_schema(self.staging.schema())
            if self.staging.exists()
            else EMPLOYEES
        )
        self.partitioning = partitioning or Partitioning(
            **self.settings().get("partitioning", {})
        )

    @property
    def history(self) -> DerivedTable:
        return self.marts[HISTORY]

    @property
    def current_state(self) -> DerivedTable:
        return self.marts[CURRENT_STATE]

    def table(self, name: str) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.location}/{name}")

    def settings(self) -> dict[str, Any]:
        """Load the settings that earlier jobs persisted for reuse."""
        return json.loads(self._files.read_text(self._settings_file) or "{}")

    def remember(self, **updates: Any) -> None:
        settings = self.settings()
        if settings | updates != settings:
            self._files.write_text(
                self._settings_file, json.dumps(settings | updates, indent=2)
            )

    def require_same_feed(self, log: ChangeLog) -> None:
        """Raise if the raw log's schema is missing any column that the tables track."""
        missing = [
            name for name in self.log.schema.names if name not in log.schema.names
        ]
        if missing:
            raise ValueError(
                f"the raw log is described without {', '.join(missing)}, which {self.location} holds"
            )

    def read_models(self, names: Sequence[str] | None = None) -> dict[str, DataFrame]:
        """Read the named tables, by default staging and all marts."""
        tables = {
            "staging": self.staging,
            **{mart.name: table for mart, table in self.marts.items()},
        }
        return {name: tables[name].read() for name in names or tables}

    def watermark(self) -> datetime | None:
        """Return the latest ingestion time in staging, or None if staging is missing or empty."""
        stored_watermark = self.staging.exists() and self.staging.note()
        return (
            datetime.fromisoformat(stored_watermark)
            if stored_watermark
            else self._last_arrival(self.staging)
        )

    def rebuild_staging(self, raw_df: DataFrame, expected_bytes: int = 0) -> None:
        """Rebuild staging and the quarantine from a full raw log."""
        side_by_side(
            self.spark,
            lambda: self._build_staging(raw_df, expected_bytes),
            lambda: self.quarantine.replace(get_rejected_rows(raw_df, self.log)),
        )

    def quarantine_new_loads(self, raw_df: DataFrame) -> None:
        """Quarantine invalid rows from loads ingested after the last quarantined load.

        A load with no valid rows does not advance the staging watermark, so the next run reads it again.
        """
        new_df = filter_by_ingestion_time(
            raw_df, after=self._last_arrival(self.quarantine), log=self.log
        )
        self.quarantine.append(get_rejected_rows(new_df, self.log))

    def merge_into_staging(
        self, raw_df: DataFrame, watermark: datetime | None = None
    ) -> None:
        """Upsert raw rows on entity key and business time, keeping the highest version. Idempotent and order-independent.

        Args:
            watermark: the latest ingestion time in staging after the merge, if known. Avoids a scan on the next run.
        """
        if not self.staging.exists():
            self._build_staging(raw_df, 0)
            return
        events = get_valid_events(raw_df, self.log)
        deduplicate = partial(winning_versions, log=self.log)
        watermark_iso = watermark and watermark.isoformat()
        self.staging.merge_resolving(
            events, [self.log.key, self.log.time], deduplicate, watermark_iso
        )

    def rebuild_mart(self, mart: Mart) -> None:
        """Rebuild a mart from the full staging table."""
        layout = mart.layout(self.log, self.staging.size(), self.partitioning.buckets)
        version = self.staging.version()
        with Scratch(self.spark) as scratch:
            mart_df, slices = mart.rows_of(
                self.staging.read(), self.log, layout, scratch
            )
            self.marts[mart].replace(mart_df, layout, slices)
        self.marts[mart].mark_current(version)

    def current_marts(self) -> set[Mart]:
        """Return the marts that have been built or refreshed since the last change to staging or to their own data."""
        if not self.staging.exists():
            return set()
        version = self.staging.version()
        return {mart for mart, table in self.marts.items() if table.is_current(version)}

    def catch_up_marts(self, after: datetime | None = None) -> dict[str, int | None]:
        """Run :meth:`catch_up_mart` for every mart, sharing one scan of staging to detect changes.

        Args:
            after: an ingestion time up to which all marts are complete. Any later rows must come from the last write
                to staging, as only the partitions of that write are scanned.
        """
        log = self.log
        mergeable_count = sum(map(self._can_merge_into, self.marts))
        if not mergeable_count:
            return self.for_each_mart(self.catch_up_mart)
        arrivals = self._arrivals(
            self.staging.read() if after is None else self.staging.read_last_written(),
            after,
        )
        with Scratch(self.spark) as scratch:
            if mergeable_count > 1:
                max_ingestion_time = F.max(log.arrival).alias(log.arrival)
                event_count = F.sum(EVENTS).alias(EVENTS)
                arrivals = scratch.keep(
                    arrivals.groupBy(log.key).agg(max_ingestion_time, event_count)
                )
            return self.for_each_mart(
                lambda mart: self.catch_up_mart(mart, after, arrivals)
            )

    def catch_up_mart(
        self,
        mart: Mart,
        after: datetime | None = None,
        arrivals: DataFrame | None = None,
    ) -> int | None:
        """Recompute and upsert the entities that are stale according to the mart's watermark column.

        Entities are recomputed from all their events, so late-arriving events correct earlier periods. Each of their
        existing rows has a replacement with the same key, so the merge only needs to match on the entity key.
        Returns the number of entities recomputed, or None if the mart had to be fully rebuilt.

        Args:
            after: an ingestion time up to which the mart is known to be complete. Only later rows are compared
                with its watermark column, which avoids shuffling all staging keys.
            arrivals: the keys and ingestion times to compare, with their ``EVENTS``, if already read from staging.
        """
        table, key = self.marts[mart], self.log.key
        if not self._can_merge_into(mart):
            self.rebuild_mart(mart)
            return None
        version = self.staging.version()
        staging_df = self.staging.read()
        arrivals = self._arrivals(staging_df, after) if arrivals is None else arrivals
        with Scratch(self.spark) as scratch:
            changed_df = scratch.keep(
                self._changed(mart, arrivals, only_new=after is not None)
            )
            stale_keys = KeySet(changed_df.select(key))
            # Evolve the schema first: adding, dropping or widening a column rewrites no rows unless done in the merge.
            table.change_schema(mart.build(staging_df.limit(0), self.log).schema)
            if stale_keys.count:
                events = self.staging.read_keys(stale_keys)
                events = (
                    scratch.keep(events)
                    if mart.per_event and not stale_keys.is_broadcast
                    else events
                )
                layout = table.layout()
                partition_sizes = (
                    layout.summed_sizes(changed_df, EVENTS) if mart.per_event else None
                )
                mart_df, slices = mart.rows_of(
                    events, self.log, layout, scratch, partition_sizes
                )
                table.replace_keys(stale_keys, mart_df, slices, deletes=False)
        table.mark_current(version)
        return stale_keys.count

    def recompute(
        self, keys: KeySet, events: DataFrame, withdrawn: bool = False
    ) -> None:
        """Recompute the given entities' rows in every mart from their staged events.

        Args:
            withdrawn: whether events were removed, in which case an entity may have none left.
        """

        def recompute_mart(mart: Mart) -> None:
            if self.marts[mart].exists():
                mart_df, slices = mart.rows_of(
                    events, self.log, self.marts[mart].layout(), scratch
                )
                self.marts[mart].replace_keys(
                    keys, mart_df, slices, withdrawn or mart.rows_can_vanish
                )
            else:
                self.rebuild_mart(mart)

        with Scratch(self.spark) as scratch:
            self.for_each_mart(recompute_mart)

    def mend_marts(self) -> None:
        """Rebuild any mart left incomplete by an interrupted write. A watermark-based catch-up also fills the gaps."""
        for mart, table in self.marts.items():
            if table.has_gaps():
                self.rebuild_mart(mart)

    def for_each_mart(
        self, step: Callable[[Mart], int | None]
    ) -> dict[str, int | None]:
        """Run a step on all marts concurrently and return the results keyed by mart name."""
        results = side_by_side(
            self.spark, *(partial(step, mart) for mart in self.marts)
        )
        return {mart.name: result for mart, result in zip(self.marts, results)}

    def _can_merge_into(self, mart: Mart) -> bool:
        return self.marts[mart].exists() and not mart.rows_can_vanish

    def _arrivals(self, staging_df: DataFrame, after: datetime | None) -> DataFrame:
        return filter_by_ingestion_time(staging_df, after, log=self.log).select(
            self.log.key, self.log.arrival, F.lit(1).alias(EVENTS)
        )

    def _changed(self, mart: Mart, arrivals: DataFrame, only_new: bool) -> DataFrame:
        """Return the keys that a mart must recompute and, for a per-event mart, an upper bound on each key's ``EVENTS``.

        With ``only_new``, earlier events are counted from the mart's existing rows, so a corrected event counts twice.
        """
        existing_df = self.marts[mart].read()
        key = self.log.key
        if not mart.per_event:
            return changed_keys(arrivals, existing_df, self.log).select(key)
        existing_df = (
            existing_df.withColumn(EVENTS, F.lit(1)) if only_new else existing_df
        )
        return changed_keys(arrivals, existing_df, self.log).select(key, EVENTS)

    def _build_staging(self, raw_df: DataFrame, expected_bytes: int) -> None:
        layout = self.partitioning.staging_layout(self.log, expected_bytes)
        self.remember(partitioning=asdict(self.partitioning))
        events = get_valid_events(raw_df, self.log)
        deduplicate = partial(winning_versions, log=self.log)
        self.staging.replace_gathered(
            layout.gather_resolved(events, [self.log.key, self.log.time], deduplicate),
            layout,
        )

    def _last_arrival(self, table: ParquetTable) -> datetime | None:
        return (
            table.read().agg(F.max(self.log.arrival)).first()[0]
            if table.exists()
            else None
        )
