"""Physical table layout: partitioning, bucketing and sort order within files."""

from __future__ import annotations

import json
import math
import zlib
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.functions.time import moment
from rosterline.operators.skew import TASK_GROUP, SLICE, TaskAssignment, Slices

# Partition column of every table. It appears only in directory names and is hidden from readers.
PARTITION_COLUMN = "part"

# Length of the ISO date prefix used as the partition value for each grain.
TIME_GRAINS = {"year": 4, "month": 7, "day": 10}

MIN_BUCKETS = 16
MAX_BUCKETS = 16_384

# A table with n buckets has a target bucket size of n * BUCKET_UNIT_BYTES.
BUCKET_UNIT_BYTES = 2**16

# Partitions above this row count are computed and written in multiple task groups.
ROWS_PER_SHARE = 500_000


def choose_bucket_count(expected_bytes: int) -> int:
    """Choose a bucket count for a table. Bucket count and size scale together: 128 for 1 GB, 4,096 for 1 TB."""
    return min(
        max(math.isqrt(expected_bytes // BUCKET_UNIT_BYTES), MIN_BUCKETS), MAX_BUCKETS
    )


def choose_time_grain(expected_bytes: int) -> str:
    """Choose the partition grain for a table spanning several years: daily above 256 GB, otherwise monthly."""
    return "day" if expected_bytes > 256 * 2**30 else "month"


@dataclass(frozen=True)
class Layout:
    """Partitioning and sort order of a table.

    Partitioning lets reads and merges prune directories; sorting lets Parquet skip pages using column statistics.

    Attributes:
        shuffle: False if the input is already clustered by partition, such as a log partitioned by ingestion time.
    """

    column: str | None = None
    sort: tuple[str, ...] = ()
    grain: str | None = None
    buckets: int | None = None
    shuffle: bool = True

    @classmethod
    def by_time(
        cls,
        column: str,
        sort: Sequence[str],
        grain: str = "month",
        shuffle: bool = True,
    ) -> Layout:
        if grain not in TIME_GRAINS:
            raise ValueError(
                f"the grain must be one of {', '.join(TIME_GRAINS)}, not {grain!r}"
            )
        return cls(column, tuple(sort), grain=grain, shuffle=shuffle)

    @classmethod
    def by_key(cls, column: str, buckets: int, then_by: Sequence[str] = ()) -> Layout:
        return cls(column, (column, *then_by), buckets=buckets)

    def partition(self, value: Column | None = None) -> Column:
        """Return the partition expression for ``value``, which defaults to the layout column."""
        if self.column is None:
            return F.lit("base")
        value = F.col(self.column) if value is None else value
        if self.buckets:
            # Hash the string representation so a key stays in the same bucket when its type is widened.
            return F.pmod(F.xxhash64(value.cast("string")), F.lit(self.buckets)).cast(
                "string"
            )
        return F.coalesce(
            value.cast("date").cast("string").substr(1, TIME_GRAINS[self.grain]),
            F.lit("none"),
        )

    def gather(self, df: DataFrame, slices: Slices | None = None) -> DataFrame:
        """Rebalance ``df`` on its existing partition column to minimize the output files per partition.

        Rebalancing coalesces small partitions into one task and splits oversized ones.
        Hot key slices also get separate files; if ``slices`` is omitted, they are planned from ``df``.
        Sliced rows already distributed by this layout's :meth:`share` are not shuffled again.
        """
        if slices and slices.share is not None:
            return df
        order_cols = self.sort[1:]
        if self.buckets and order_cols:
            slices = slices or Slices.plan(df, self.column, order_cols)
            return (
                slices.assign(df, self.column, order_cols)
                .hint("rebalance", PARTITION_COLUMN, SLICE)
                .drop(SLICE)
            )
        return (
            df.hint("rebalance", PARTITION_COLUMN)
            if self.column and self.shuffle
            else df
        )

    def sizes(self, df: DataFrame) -> Counter[str]:
        """Return the row count per partition."""
        return Counter(dict(df.groupBy(self.partition()).count().collect()))

    def summed_sizes(self, counts_df: DataFrame, count_col: str) -> Counter[str]:
        """Compute :meth:`sizes` from row counts pre-aggregated by the layout column."""
        return Counter(
            dict(counts_df.groupBy(self.partition()).sum(count_col).collect())
        )

    def share(
        self, key: str, row_counts: Mapping[str, int], slices: Slices
    ) -> TaskAssignment:
        """Build the assignment of each partition's rows to write tasks. Rows must have the slice column.

        Unless all rows fit in one task, task groups are numbered sequentially. Hash collisions, which increase with
        table size, would put several full groups in the same task and make its sort spill to disk.
        """
        if sum(row_counts.values()) <= ROWS_PER_SHARE:
            return TaskAssignment(
                F.hash(self.partition(), *[SLICE] * bool(self.buckets))
            )
        task_ranges, num_tasks = {}, 0
        for partition in sorted(row_counts):
            num_groups = math.ceil(row_counts[partition] / ROWS_PER_SHARE)
            task_ranges[partition], num_tasks = (
                num_tasks,
                num_groups,
            ), num_tasks + num_groups
        task_range = _look_up(task_ranges, self.partition())
        task_id = task_range[0] + F.pmod(F.xxhash64(key, SLICE), task_range[1]).cast(
            "int"
        )
        if not self.buckets:
            return TaskAssignment(task_id, num_tasks)
        return TaskAssignment(
            F.when(F.col(SLICE) > 0, num_tasks - 1 + F.col(SLICE)).otherwise(task_id),
            num_tasks + len(slices.cuts),
        )

    def gather_resolved(
        self,
        df: DataFrame,
        on: Sequence[str],
        deduplicate: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Deduplicate by ``on`` (a key and its ordering columns) and repartition for writing in a single shuffle.

        ``on`` must include the layout column, and ``deduplicate`` should also group by ``TASK_GROUP`` when present.
        Deduplication runs as a separate step only if one value has enough duplicates to fill a task.
        """
        (key, *order_cols), row_counts = on, self.sizes(df)
        slices = Slices.plan(df, key, order_cols, row_counts.total())
        if slices.flooded:
            return self.gather(
                deduplicate(df).withColumn(PARTITION_COLUMN, self.partition()), slices
            )
        shuffled_df = (
            self.share(key, row_counts, slices)
            .deal(slices.assign(df, key, order_cols))
            .drop(SLICE)
        )
        return (
            deduplicate(shuffled_df)
            .drop(TASK_GROUP)
            .withColumn(PARTITION_COLUMN, self.partition())
        )

    def order(self, df: DataFrame) -> DataFrame:
        """Sort rows within each Spark partition by the partition column and the layout's sort columns."""
        return (
            df.sortWithinPartitions(PARTITION_COLUMN, *self.sort) if self.column else df
        )

    def may_hold(self, earliest: datetime | None, latest: datetime | None) -> Column:
        """Build a partition pruning predicate for a time layout. Bounds are inclusive; None means unbounded."""
        period = F.col(PARTITION_COLUMN).substr(1, TIME_GRAINS[self.grain])
        predicate = F.lit(True)
        if earliest is not None:
            predicate &= period >= self.partition(moment(earliest))
        if latest is not None:
            predicate &= period <= self.partition(moment(latest))
        return predicate


def _look_up(mapping: Mapping[str, Sequence[int]], lookup_key: Column) -> Column:
    """Look up a key in a constant mapping. Spark map lookups are linear scans, so entries are bucketed by CRC32."""
    buckets = [{} for _ in mapping]
    for key, values in mapping.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = values
    hash_table = F.from_json(
        F.lit(json.dumps(buckets)), "array<map<string, array<int>>>"
    )
    return hash_table[(F.crc32(lookup_key.cast("binary")) % len(buckets)).cast("int")][
        lookup_key
    ]
