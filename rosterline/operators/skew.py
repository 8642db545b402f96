"""Skew handling: detect hot keys that are too large for one task and spread their rows over several.

Sampling only determines slice boundaries. Every row is processed regardless of the sample, so it can
affect load balancing but never results.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegralType

from rosterline.sources.scratch import Scratch

# Minimum rows per slice. Anything smaller does not justify a separate task.
MIN_SLICE_ROWS_SETTING = "spark.rosterline.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 25_000

# Caps the slice size so a task can sort a few slices in memory, even with few shuffle partitions.
MAX_SLICE_ROWS = 250_000

# Slicing costs a second pass over a key's rows, which pays off only if they fill more than this many slices.
HOT_KEY_SLICES = 2

# Maximum row count for broadcasting a narrow table of ids and numeric values.
MAX_BROADCAST_KEYS_SETTING = "spark.rosterline.maxBroadcastKeys"
DEFAULT_MAX_BROADCAST_KEYS = 2_000_000

# Above this load a Bloom filter is saturated and most rows pass as false positives.
_MAX_VALUES_PER_WORD = 40

# Slice size grows with the table to cap the number of boundaries at about this value. That bounds
# the sample, the boundary list and everything that holds one row per slice.
MAX_CUTS = 131_072
SAMPLED_ROWS_PER_SLICE = 64

# Column holding a row's slice index.
SLICE = "_slice"

# Column identifying rows that are written together. After repartitioning by it, windows that include it need no shuffle.
TASK_GROUP = "_share"

_LOSSLESS_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def sort_key(columns: Sequence[str]) -> Column:
    """Build a struct that sorts by the given columns in ascending order with nulls last."""
    fields = []
    for index, name in enumerate(columns):
        fields += [
            F.col(name).isNull().alias(f"null{index}"),
            F.col(name).alias(f"value{index}"),
        ]
    return F.struct(*fields)


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks the session uses for a large stage."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        int(
            spark.conf.get(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
            )
            or 1
        ),
        spark.sparkContext.defaultParallelism,
    )


def rows_per_slice(spark: SparkSession, total_rows: int, small: bool = False) -> int:
    """Return the target slice size: half an evenly loaded shuffle partition, but at least the configured minimum.

    It grows past ``MAX_SLICE_ROWS`` only as far as needed to stay within ``MAX_CUTS``.

    Args:
        small: use the configured minimum as long as ``MAX_CUTS`` allows, regardless of the partition count.
    """
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS)))
    target_rows = (
        min_rows
        if small
        else min(total_rows // (2 * parallelism(spark)), MAX_SLICE_ROWS)
    )
    return max(min_rows, target_rows, total_rows // MAX_CUTS, 1)


def can_broadcast(spark: SparkSession, key_count: int) -> bool:
    """Return whether a table of ids and numeric values with ``key_count`` rows is small enough to broadcast."""
    return key_count <= _broadcast_limit(spark)


def _broadcast_limit(spark: SparkSession) -> int:
    return int(
        spark.conf.get(MAX_BROADCAST_KEYS_SETTING, str(DEFAULT_MAX_BROADCAST_KEYS))
    )


@dataclass(frozen=True)
class TaskAssignment:
    """Assignment of rows to the tasks that compute and write them.

    Attributes:
        number: group id shared by rows that belong in the same task.
        tasks: if set, group ids are below this count and each gets its own task. Otherwise groups may share a task.
    """

    number: Column
    tasks: int | None = None

    def deal(self, df: DataFrame) -> DataFrame:
        """Add ``TASK_GROUP`` to rows that already have a slice index, and repartition by it."""
        assigned = df.withColumn(TASK_GROUP, self.number)
        return (
            assigned.repartitionById(self.tasks, TASK_GROUP)
            if self.tasks
            else assigned.repartition(TASK_GROUP)
        )


@dataclass(frozen=True)
class Slices:
    """Range boundaries that split the ordered rows of hot keys into slices of roughly equal size.

    Results are correct for any boundaries, so slices planned on a cheap table (the raw log) can be reused on an
    expensive one with the same key and order column types (the history derived from it).

    Attributes:
        cuts: ascending :func:`sort_key` boundaries, stored as JSON so that many can be sent to executors in one literal.
        share: if set, windows are shuffled by this function of a row's key and slice instead of by those two columns.
    """

    hot_keys: tuple[Any, ...] = ()
    cuts: tuple[str, ...] = ()
    cut_type: DataType | None = None
    share: TaskAssignment | None = None

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        key: str,
        order: Sequence[str] = (),
        total_rows: int | None = None,
        small: bool = False,
    ) -> Slices:
        """Sample the key and order columns to detect hot keys and choose their slice boundaries.

        Args:
            total_rows: the row count, or a close bound on it, if that is cheaper to obtain than running a count.
            small: for operations that hold a whole slice in memory; see :func:`rows_per_slice`.
        """
        row_count = df.count() if total_rows is None else total_rows
        slice_size = rows_per_slice(df.sparkSession, row_count, small)
        if row_count <= HOT_KEY_SLICES * slice_size:
            return cls()
        step = min(SAMPLED_ROWS_PER_SLICE, slice_size)
        sample = df.select(key, *order).sample(step / slice_size, seed=0)
        sample = sample.select(
            F.col(key).alias("key"), sort_key([key, *order]).alias("cut")
        )
        # Every step-th sampled row of a key is a boundary, giving at most about MAX_CUTS in total.
        boundary_rows = (
            sample.withColumn(
                "number", F.row_number().over(Window.partitionBy("key").orderBy("cut"))
            )
            .where(f"number > 1 AND (number - 1) % {step} = 0")
            .select(
                "key", "number", F.to_json("cut", _LOSSLESS_JSON_OPTIONS).alias("cut")
            )
            .collect()
        )
        boundary_rows.sort(key=lambda row: (row.key is None, row.key, row.number))
        boundary_counts = Counter(row.key for row in boundary_rows)
        hot_keys = tuple(
            key_value
            for key_value, count in boundary_counts.items()
            if count >= HOT_KEY_SLICES
        )
        boundaries = tuple(
            row.cut
            for row in boundary_rows
            if boundary_counts[row.key] >= HOT_KEY_SLICES
        )
        return cls(hot_keys, boundaries, sample.schema["cut"].dataType)

    @property
    def flooded(self) -> bool:
        """Whether more than a slice's worth of rows share one sort key, so no boundary can split them."""
        return len(set(self.cuts)) < len(self.cuts)

    def is_hot(self, key: str) -> Column:
        """Return a predicate that is true for hot keys and false, never null, for all others."""
        in_hot_keys = F.col(key).isNotNull() & F.col(key).isin(
            [k for k in self.hot_keys if k is not None]
        )
        return (
            in_hot_keys | F.col(key).isNull() if None in self.hot_keys else in_hot_keys
        )

    def assign(self, df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
        """Add each row's slice index, which is non-decreasing within a key and 0 for keys that are not hot."""
        df = df.withColumn(SLICE, F.lit(0))
        if not self.cuts:
            return df
        df = df.withColumn("_place", F.when(self.is_hot(key), sort_key([key, *order])))
        # Binary search for the number of boundaries at or before the row. Each step resolves one bit and
        # is a separate projection so that the search stays in generated code.
        for bit in reversed(range(len(self.cuts).bit_length())):
            stride = 1 << bit
            midpoints_json = ",".join(self.cuts[stride - 1 :: 2 * stride])
            midpoints = F.from_json(
                F.lit(f"[{midpoints_json}]"),
                ArrayType(self.cut_type),
                _LOSSLESS_JSON_OPTIONS,
            )
            next_bit = F.when(F.get(midpoints, SLICE) <= F.col("_place"), 1).otherwise(
                0
            )
            df = df.withColumn(SLICE, F.col(SLICE) * 2 + next_bit)
        # Spark traces join keys through projections, doubling in cost with each step here. The explode stops that.
        return df.drop("_place").withColumn(SLICE, F.explode(F.array(SLICE)))


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str,
    key_count: int | None = None,
) -> DataFrame:
    """Join a skewed DataFrame to a lookup table of ids and numeric values with at most one row per key.

    The lookup table is broadcast if its row count allows. Otherwise only its few hot-key rows are, so
    hot keys are joined without a shuffle while all other keys shuffle evenly. Both inputs are read
    more than once and should be materialized tables or cheap views of them.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        key_count: the row count of ``lookup_df``, or a bound on it, if known.
    """
    if can_broadcast(
        df.sparkSession, lookup_df.count() if key_count is None else key_count
    ):
        joined = df.join(F.broadcast(lookup_df), key, how)
    else:
        is_hot = Slices.plan(df, key).is_hot(key)
        hot_joined = df.where(is_hot).join(
            F.broadcast(lookup_df.where(is_hot)), key, how
        )
        joined = df.where(~is_hot).join(lookup_df, key, how).unionByName(hot_joined)
    return joined.select(
        *df.columns, *(name for name in joined.columns if name not in df.columns)
    )


def _bit_mask(value: Column) -> Column:
    """Return a 64-bit mask with a single bit set, at the index given by the value's low six bits."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), value.bitwiseAND(63).cast("int")
    )


def _build_bitmap(df: DataFrame, word_index: Column, mask: Column) -> DataFrame:
    """Build a bitmap with one row per word, holding the bitwise OR of that word's masks."""
    return df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))


def _probe_bitmap(
    df: DataFrame, bitmap: DataFrame, word_index: Column, mask: Column, how: str
) -> DataFrame:
    return df.join(
        F.broadcast(bitmap),
        (word_index == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) == mask),
        how,
    )


def split_by_possible_match(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    lookup_count: int,
    scratch: Scratch | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that cannot match ``lookup_df`` on ``on`` and rows that may.

    The lookup keys are broadcast as hashes or, if there are too many, as a Bloom filter whose word count is the
    broadcast limit. False positives increase as the filter fills up, but there are no false negatives.

    Args:
        scratch: where to materialize the Bloom filter. If omitted, it is recomputed whenever the results are read.
    """
    max_words = _broadcast_limit(df.sparkSession)
    key_hash = F.xxhash64(*on)
    if lookup_count <= max_words:
        hashes = F.broadcast(lookup_df.select(key_hash.alias("_sought")))
        join_condition = key_hash == F.col("_sought")
        return df.join(hashes, join_condition, "left_anti"), df.join(
            hashes, join_condition, "left_semi"
        )
    if lookup_count > _MAX_VALUES_PER_WORD * max_words:
        return df.limit(0), df
    word_index = F.shiftrightunsigned(key_hash, 12) % max_words
    mask = _bit_mask(key_hash).bitwiseOR(_bit_mask(F.shiftright(key_hash, 6)))
    bitmap = _build_bitmap(lookup_df, word_index, mask)
    bitmap = scratch.keep(bitmap) if scratch else bitmap
    return _probe_bitmap(df, bitmap, word_index, mask, "left_anti"), _probe_bitmap(
        df, bitmap, word_index, mask, "left_semi"
    )


class KeySet:
    """The entity keys that a job processes. They are counted once, and the count determines the join strategy.

    Integer ids over the broadcast limit are packed into a bitmap of 64 consecutive ids per word, which often fits.

    Args:
        values: a materialized table, or a cheap view of one, with a single column of distinct ids.
    """

    def __init__(self, values: DataFrame) -> None:
        self.values = values
        (self.column,) = values.columns
        self.count = values.count()
        self._listed = can_broadcast(values.sparkSession, self.count)
        self._packed = None
        if not self._listed and self._has_integers(values):
            bitmap = _build_bitmap(values, *self._place())
            self._packed = (
                bitmap if can_broadcast(values.sparkSession, bitmap.count()) else None
            )

    @property
    def is_broadcast(self) -> bool:
        """Whether filtering uses a broadcast join, so that repeating it costs only a scan."""
        return self._listed or self._packed is not None

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in this set."""
        if not self.count:
            return df.limit(0)
        return self._join(df, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is null or not in this set."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        if self._packed is not None and self._has_integers(df):
            return _probe_bitmap(df, self._packed, *self._place(), how)
        return skew_join(df, self.values, self.column, how, self.count)

    def _has_integers(self, df: DataFrame) -> bool:
        return isinstance(df.schema[self.column].dataType, IntegralType)

    def _place(self) -> tuple[Column, Column]:
        """Return the word index and bit mask that uniquely identify an id in the bitmap."""
        id_col = F.col(self.column).cast("long")
        return F.shiftright(id_col, 6), _bit_mask(id_col)
