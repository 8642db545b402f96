"""Overwrite, append, merge and delete operations for partitioned Parquet tables.

A table consists of plain Parquet files under ``data/``, readable by any tool, and a ``table.json`` with its
schema and layout. Updates replace whole partitions using Spark's dynamic partition overwrite and leave all
other files untouched. Only changed rows are shuffled; unchanged rows are copied by the tasks that read them.

Because the overwrite is not atomic, new data is first written to ``redo/`` and then copied into place.
If a job fails before the redo copy is complete, the table is unchanged. If it fails later, readers load
the affected partitions from the redo copy and the next write completes the commit. Tables that can be
recomputed from a source table can skip the redo copy: see :class:`DerivedTable`.

Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rosterline.functions.time import MICROSECOND, moment
from rosterline.operators.skew import (
    KeySet,
    Slices,
    parallelism,
    split_by_possible_match,
)
from rosterline.sources.files import HadoopFileSystem
from rosterline.sources.layout import (
    PARTITION_COLUMN,
    ROWS_PER_SHARE,
    Layout,
    choose_bucket_count,
)
from rosterline.sources.schema_sync import (
    SchemaChange,
    conform_to_schema,
    merge_schemas,
)
from rosterline.sources.scratch import Scratch
from rosterline.sources.splits import small_splits

logger = logging.getLogger(__name__)

# Maps the existing rows of some partitions to (unchanged rows, new or updated rows repartitioned for writing).
ChangeFunction = Callable[[DataFrame], tuple[DataFrame, DataFrame | None]]

# Each merge adds a file to every affected partition. Past this many small files, the next merge compacts them.
_SMALL_FILES_PER_PARTITION = 8
_SMALL_FILE_BYTES = 2**24


@dataclass(frozen=True)
class _TableMetadata:
    """Table metadata stored in ``table.json``.

    Attributes:
        retired: Dropped columns that are still present in older files.
        rewritten: Partitions overwritten by the last write, or None for the whole table.
        note: Commit note recorded by the last writer.
    """

    schema: StructType
    layout: Layout
    retired: Sequence[str] = ()
    rewritten: Sequence[str] | None = None
    write_id: str = ""
    note: str | None = None

    @property
    def stored_schema(self) -> StructType:
        return StructType([*self.schema, StructField(PARTITION_COLUMN, StringType())])

    def to_json(self) -> str:
        return json.dumps(
            {
                **vars(self),
                "schema": self.schema.jsonValue(),
                "layout": asdict(self.layout),
            }
        )

    @classmethod
    def from_json(cls, text: str) -> _TableMetadata:
        fields = json.loads(text)
        layout = Layout(**{**fields["layout"], "sort": tuple(fields["layout"]["sort"])})
        return cls(
            **{
                **fields,
                "schema": StructType.fromJson(fields["schema"]),
                "layout": layout,
            }
        )


class ParquetTable:
    """A Parquet table stored at ``path``. DataFrames read from it are valid until the next rewrite."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = HadoopFileSystem(spark, self.path)
        self._data = f"{self.path}/data"
        self._redo = f"{self.path}/redo"
        self._description_file = f"{self.path}/table.json"
        self._redo_description_file = f"{self._redo}/_table.json"

    def exists(self) -> bool:
        return self._files.exists(self._description_file)

    def size(self) -> int:
        """Return the total size of the table's Parquet files in bytes."""
        return self._files.size(self._data)

    def schema(self) -> StructType:
        return self._describe()[0].schema

    def layout(self) -> Layout:
        return self._describe()[0].layout

    def note(self) -> str | None:
        """Return the last merge's commit note, or None if another operation has changed the rows since."""
        return self._describe()[0].note

    def version(self) -> str:
        """Return a version identifier derived from the last write ID and file statistics."""
        return f"{self._describe()[0].write_id} {self._files.exists(self._data) and self._files.census(self._data)}"

    def has_batch(self, batch_name: str, prefix: str = "") -> bool:
        """Return whether a batch was appended under this name, optionally preceded by the glob pattern ``prefix``."""
        if not re.fullmatch(r"[\w.-]+", batch_name, re.ASCII):
            raise ValueError(f"{batch_name!r} cannot be used as the name of a batch")
        return self._files.any_match(
            f"{self._data}/{PARTITION_COLUMN}={prefix}{batch_name}"
        )

    def read(self) -> DataFrame:
        return self._scan().drop(PARTITION_COLUMN)

    def read_last_written(self) -> DataFrame:
        """Read the most recently overwritten partitions, pruning all others."""
        rewritten = self._describe()[0].rewritten
        df = self._scan()
        return (
            df
            if rewritten is None
            else df.where(F.col(PARTITION_COLUMN).isin(rewritten))
        ).drop(PARTITION_COLUMN)

    def watch(self) -> DataFrame:
        """Read new files as a stream. Existing rows are emitted again after a rewrite."""
        return self.spark.readStream.schema(self.schema()).parquet(
            self._data, recursiveFileLookup=True
        )

    def read_key(self, value: Any) -> DataFrame:
        """Read rows whose layout column equals ``value``, without listing files in other buckets."""
        metadata, has_pending_commit = self._describe()
        layout = metadata.layout
        if not layout.buckets:
            raise ValueError(f"{self.path} is not laid out by key")
        lookup_key = F.lit(value).cast(metadata.schema[layout.column].dataType)
        (bucket,) = (
            self.spark.range(1, numPartitions=1)
            .select(layout.partition(lookup_key))
            .first()
        )
        bucket_path = f"{self._data}/{PARTITION_COLUMN}={bucket}"
        if not has_pending_commit and self._files.exists(bucket_path):
            bucket_df = self.spark.read.schema(metadata.schema).parquet(bucket_path)
        else:
            bucket_df = (
                self._scan()
                .where(F.col(PARTITION_COLUMN) == bucket)
                .drop(PARTITION_COLUMN)
            )
        return bucket_df.where(F.col(layout.column) == lookup_key)

    def read_keys(self, keys: KeySet) -> DataFrame:
        """Read rows matching ``keys``, pruning other buckets if the table is bucketed by the key column."""
        layout, df = self.layout(), self._scan()
        if layout.column == keys.column:
            df = df.where(
                F.col(PARTITION_COLUMN).isin(
                    _collect_partition_names(
                        keys.values.withColumn(PARTITION_COLUMN, layout.partition())
                    )
                )
            )
        return keys.matching(df.drop(PARTITION_COLUMN))

    def read_range(self, start: datetime | None, end: datetime | None) -> DataFrame:
        """Read rows whose layout column is in ``[start, end)``, pruning partitions outside the range."""
        layout = self._describe()[0].layout
        if not layout.grain:
            raise ValueError(f"{self.path} is not laid out by time")
        df = self._scan().where(layout.may_hold(start, end and end - MICROSECOND))
        if start is not None:
            df = df.where(F.col(layout.column) >= moment(start))
        if end is not None:
            df = df.where(F.col(layout.column) < moment(end))
        return df.drop(PARTITION_COLUMN)

    def replace(
        self, df: DataFrame, layout: Layout = Layout(), slices: Slices | None = None
    ) -> None:
        """Create or overwrite the table with ``df``.

        Args:
            slices: Precomputed hot-key slices, if available. Avoids evaluating ``df`` just to sample it.
        """
        self.replace_gathered(
            layout.gather(df.withColumn(PARTITION_COLUMN, layout.partition()), slices),
            layout,
        )

    def replace_gathered(self, partitioned_df: DataFrame, layout: Layout) -> None:
        """Like :meth:`replace`, for a DataFrame that is already repartitioned for the layout."""
        metadata = _TableMetadata(
            partitioned_df.drop(PARTITION_COLUMN).schema,
            layout,
            write_id=uuid.uuid4().hex,
        )
        if self.exists():
            self._settle()
            self._commit(partitioned_df, metadata)
        else:
            self._overwrite(layout.order(partitioned_df), whole_table=True)
            self._write_new_file(self._description_file, metadata.to_json())

    def relayout(self, layout: Layout) -> None:
        """Rewrite the table to change its layout or compact its files. All old files are replaced.

        If the layout is unchanged, only partitions that need compaction are shuffled. The rest are copied.
        """
        old_metadata = self._settle()
        if layout == old_metadata.layout and layout.column and layout.shuffle:
            df = self._scan()
            is_fragmented = F.col(PARTITION_COLUMN).isin(
                _find_fragmented_partitions(df)
            )
            partitioned_df = df.where(~is_fragmented).unionByName(
                layout.gather(df.where(is_fragmented))
            )
        else:
            partitioned_df = layout.gather(
                self.read().withColumn(PARTITION_COLUMN, layout.partition())
            )
        self._commit(
            partitioned_df,
            _TableMetadata(old_metadata.schema, layout, note=old_metadata.note),
        )

    def grow_buckets(self) -> None:
        """Rebucket the table once it needs at least twice as many buckets, i.e. each time it quadruples in size."""
        layout = self.layout()
        target_buckets = choose_bucket_count(self.size())
        if layout.buckets and target_buckets >= 2 * layout.buckets:
            logger.info("spreading %s over %d buckets", self.path, target_buckets)
            self.relayout(replace(layout, buckets=target_buckets))

    def append(self, df: DataFrame, batch_name: str | None = None) -> None:
        """Atomically append ``df`` as a new partition, adding and widening columns as needed.

        Passing ``batch_name`` makes the append idempotent: a batch already in the table is skipped.
        An empty batch without a name is not recorded.
        """
        if not self.exists():
            self._files.make_folder(self._data)
            self._write_new_file(
                self._description_file, _TableMetadata(df.schema, Layout()).to_json()
            )
        metadata = self._settle()
        if metadata.layout.column is not None and metadata.layout.shuffle:
            raise ValueError(
                f"appended rows would lie outside the layout of {self.path}; merge them instead"
            )
        if batch_name is not None and self.has_batch(batch_name):
            return
        schema = merge_schemas(metadata.schema, df.schema)
        self.change_schema(schema)
        df = conform_to_schema(df, schema)
        if metadata.layout.sort:
            df = df.sortWithinPartitions(*metadata.layout.sort)
        temp_path = f"{self.path}/incoming-{uuid.uuid4().hex}"
        self._files.make_temporary_folder(temp_path)
        try:
            self._save(df.write.mode("append"), temp_path)
            if (
                batch_name is not None
                or not self.spark.read.schema(schema).parquet(temp_path).isEmpty()
            ):
                self._files.publish(
                    temp_path,
                    f"{self._data}/{PARTITION_COLUMN}={batch_name or uuid.uuid4().hex}",
                )
        finally:
            self._files.discard(temp_path)

    def merge(
        self,
        source_df: DataFrame,
        on: Sequence[str],
        update_columns: Sequence[str] | None = None,
    ) -> None:
        """Upsert ``source_df`` using ``on`` as the merge key. No rows are deleted.

        The table adopts the source schema: columns are added, dropped and cast to match. The
        source is materialized once, and rejected if it contains null or duplicate keys.

        Args:
            update_columns: Columns to update in matched rows. Defaults to all columns.
        """
        with Scratch(self.spark) as scratch:
            source_df = scratch.keep(source_df)
            _require_unique_keys(source_df, on)
            self.merge_prepared(source_df, source_df.select(*on), update_columns)

    def merge_prepared(
        self,
        source_df: DataFrame,
        on: DataFrame,
        update_columns: Sequence[str] | None = None,
    ) -> None:
        """Like :meth:`merge`, but skip materializing and validating the source when its keys are already known.

        Args:
            on: The merge key columns, with exactly the source's values, read from materialized data.
        """
        layout = self._settle().layout
        if layout.column not in on.columns:
            raise ValueError(
                f"{self.path} can only be merged on columns that include its layout column"
            )
        partitioned_df = source_df.withColumn(PARTITION_COLUMN, layout.partition())
        affected_partitions = _collect_partition_names(
            on.withColumn(PARTITION_COLUMN, layout.partition())
        )

        def apply_merge(target_df: DataFrame) -> tuple[DataFrame, DataFrame]:
            unmatched_df, merged_df = _upsert(
                target_df, partitioned_df, on, update_columns
            )
            return unmatched_df, layout.gather(merged_df)

        self._rewrite(affected_partitions, apply_merge, source_df.schema)

    def merge_resolving(
        self,
        source_df: DataFrame,
        on: Sequence[str],
        resolver: Callable[[DataFrame], DataFrame],
        note: str | None = None,
    ) -> None:
        """Merge ``source_df``, using ``resolver`` to resolve conflicts between existing and incoming rows.

        The resolver must return one row per ``on`` key. It receives the source rows and any existing rows that may
        match them, or all rows of the affected partitions if the source has at least as many. As in :meth:`merge`,
        the table adopts the source schema. The source is evaluated several times.

        Args:
            note: Commit note to record together with the rows.
        """
        layout = self._settle().layout
        source_counts = layout.sizes(source_df)

        def apply_merge(target_df: DataFrame) -> tuple[DataFrame, DataFrame]:
            if target_df.count() <= source_counts.total():
                unmatched_df = target_df.limit(0)
                candidates_df = target_df
            else:
                unmatched_df, candidates_df = split_by_possible_match(
                    target_df, source_df, on, source_counts.total(), scratch
                )
            return unmatched_df, layout.gather_resolved(
                candidates_df.drop(PARTITION_COLUMN).unionByName(source_df),
                on,
                resolver,
            )

        with Scratch(self.spark) as scratch:
            self._rewrite(list(source_counts), apply_merge, source_df.schema, note=note)

    def replace_keys(
        self,
        keys: KeySet,
        df: DataFrame,
        slices: Slices | None = None,
        deletes: bool = True,
    ) -> None:
        """Replace all rows matching ``keys`` with ``df``, which must not contain any other keys.

        Args:
            slices: See :meth:`replace`.
            deletes: Set to False for a cheaper write if every key is guaranteed to have a row afterwards.
        """
        layout = self._settle().layout
        partitioned_df = df.withColumn(PARTITION_COLUMN, layout.partition())
        affected_partitions = self._partitions_with(keys, partitioned_df)
        replacement_df = layout.gather(partitioned_df, slices)
        self._rewrite(
            affected_partitions,
            lambda target_df: (keys.others(target_df), replacement_df),
            df.schema,
            deletes,
        )

    def delete_keys(self, keys: KeySet) -> None:
        """Delete all rows matching ``keys``."""
        self._rewrite(
            self._partitions_with(keys),
            lambda target_df: (keys.others(target_df), None),
            deletes=True,
        )

    def delete_where(self, condition: Column) -> None:
        """Delete the rows for which the condition is true."""
        self._settle()
        affected_partitions = _collect_partition_names(self._scan().where(condition))
        self._rewrite(
            affected_partitions,
            lambda target_df: (target_df.where(~condition.eqNullSafe(True)), None),
            deletes=True,
        )

    def change_schema(self, schema: StructType) -> None:
        """Add, drop and cast columns to match ``schema``."""
        self._rewrite([], lambda target_df: (target_df, None), schema)

    def _partitions_with(
        self, keys: KeySet, source_df: DataFrame | None = None
    ) -> list[str]:
        """Return the partitions that contain or will contain ``keys``. Skips the scan if partitioned by that key."""
        layout = self._settle().layout
        if layout.column == keys.column:
            return _collect_partition_names(
                keys.values.withColumn(PARTITION_COLUMN, layout.partition())
            )
        matched_df = keys.matching(self._scan()).select(PARTITION_COLUMN)
        return _collect_partition_names(
            matched_df
            if source_df is None
            else matched_df.union(source_df.select(PARTITION_COLUMN))
        )

    def _describe(self) -> tuple[_TableMetadata, bool]:
        """Return the current metadata and whether its commit is still pending under ``redo/``."""
        published_json = self._files.read_text(self._description_file)
        redo_json = self._files.read_text(self._redo_description_file)
        if redo_json is not None and redo_json != published_json:
            return _TableMetadata.from_json(redo_json), True
        if published_json is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return _TableMetadata.from_json(published_json), False

    def _settle(self) -> _TableMetadata:
        """Complete any interrupted commit and return the current metadata."""
        metadata, has_pending_commit = self._describe()
        if has_pending_commit:
            logger.warning("finishing an interrupted write to %s", self.path)
            self._publish(metadata, deletes=True)
        return metadata

    def _scan(self) -> DataFrame:
        metadata, has_pending_commit = self._describe()
        reader = self.spark.read.schema(metadata.stored_schema)
        if not has_pending_commit:
            return reader.parquet(self._data)
        redo_df = reader.parquet(self._redo)
        if metadata.rewritten is None:
            return redo_df
        return (
            reader.parquet(self._data)
            .where(~F.col(PARTITION_COLUMN).isin(metadata.rewritten))
            .unionByName(redo_df)
        )

    def _rewrite(
        self,
        partitions: list[str],
        change_fn: ChangeFunction,
        schema: StructType | None = None,
        deletes: bool = False,
        note: str | None = None,
    ) -> None:
        """Rewrite the given partitions by applying ``change_fn``, and evolve the table to ``schema``.

        Adding, dropping or widening columns leaves other partitions untouched, because their Parquet
        files can be read with the new schema. Any other schema change requires a full table rewrite.

        Args:
            deletes: Whether the change can leave a partition empty.
        """
        old_metadata = self._settle()
        schema = schema or old_metadata.schema
        schema_change = SchemaChange.between(old_metadata.schema, schema)
        if schema_change:
            logger.info("changing the schema of %s: %s", self.path, schema_change)
        elif not partitions:
            return
        target_df = self._scan()
        if schema_change.converted or set(schema_change.added) & set(
            old_metadata.retired
        ):
            new_metadata = _TableMetadata(schema, old_metadata.layout)
        else:
            new_metadata = _TableMetadata(
                schema,
                old_metadata.layout,
                [*old_metadata.retired, *schema_change.dropped],
                sorted(partitions),
            )
            target_df = target_df.where(F.col(PARTITION_COLUMN).isin(partitions))
        output_df, changed_df = change_fn(
            conform_to_schema(target_df, new_metadata.stored_schema)
        )
        deletes = deletes and not set(partitions) <= set(
            _collect_partition_names(output_df)
        )
        if changed_df is not None and self._is_fragmented():
            output_df = old_metadata.layout.gather(output_df.unionByName(changed_df))
        elif changed_df is not None:
            output_df = output_df.unionByName(changed_df)
        self._commit(output_df, replace(new_metadata, note=note), deletes)

    def _is_fragmented(self) -> bool:
        num_partitions, num_files, total_bytes = self._files.census(self._data)
        excess_files = (
            num_files
            - _SMALL_FILES_PER_PARTITION * num_partitions
            - total_bytes // _SMALL_FILE_BYTES
            - parallelism(self.spark)
        )
        # A file with the target row count needs no compaction, however small it is after compression.
        return (
            excess_files > 0 and excess_files > self._scan().count() // ROWS_PER_SHARE
        )

    def _commit(
        self, df: DataFrame, metadata: _TableMetadata, deletes: bool = False
    ) -> None:
        """Write ``df`` to ``redo/``, mark the redo copy as complete, and publish it."""
        sorted_df = metadata.layout.order(conform_to_schema(df, metadata.stored_schema))
        self._save(sorted_df.write.mode("overwrite"), self._redo)
        metadata = replace(metadata, write_id=uuid.uuid4().hex)
        self._write_new_file(self._redo_description_file, metadata.to_json())
        self._publish(metadata, deletes)
        self._files.discard(self._redo)

    def _publish(self, metadata: _TableMetadata, deletes: bool) -> None:
        redo_df = self.spark.read.schema(metadata.stored_schema).parquet(self._redo)
        self._overwrite(
            metadata.layout.order(redo_df), whole_table=metadata.rewritten is None
        )
        if deletes and metadata.rewritten:
            # Dynamic partition overwrite skips partitions with no output rows, so clear them explicitly.
            for name in set(metadata.rewritten) - set(
                _collect_partition_names(redo_df)
            ):
                redo_df.drop(PARTITION_COLUMN).limit(0).write.mode("overwrite").parquet(
                    f"{self._data}/{PARTITION_COLUMN}={name}"
                )
        self._files.write_text(self._description_file, metadata.to_json())

    def _overwrite(self, df: DataFrame, whole_table: bool) -> None:
        mode = "static" if whole_table else "dynamic"
        self._save(
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", mode)
            .partitionBy(PARTITION_COLUMN),
            self._data,
        )

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        """Write Parquet with zstd, which compresses better than Spark's default, as merges often copy whole partitions."""
        with small_splits(self.spark):
            writer.option("compression", "zstd").parquet(path)

    def _write_new_file(self, path: str, text: str) -> None:
        self._files.write_text(f"{path}.draft", text)
        self._files.publish(f"{path}.draft", path)


class DerivedTable(ParquetTable):
    """A table that can be recomputed from a source table, so merges skip the redo copy and write each row once.

    Spark stages the new partitions and then swaps them in one by one. After a failure, each partition is either
    old or new, and retrying the merge completes it. Only a failure during a swap can leave a partition missing,
    which :meth:`has_gaps` detects. Schema changes, and deletes that may empty a partition, still use the
    redo copy.
    """

    @property
    def _swapping_file(self) -> str:
        return f"{self.path}/swapping.txt"

    @property
    def _versions_file(self) -> str:
        return f"{self.path}/versions.txt"

    def mark_current(self, source_version: str) -> None:
        """Mark this table as up to date with the given version of its source table."""
        if not self.is_current(source_version):
            self._files.write_text(
                self._versions_file, f"{source_version}\n{self.version()}"
            )

    def is_current(self, source_version: str) -> bool:
        """Return whether the table was marked up to date with ``source_version`` and has not been modified since."""
        return (
            self.exists()
            and self._files.read_text(self._versions_file)
            == f"{source_version}\n{self.version()}"
        )

    def has_gaps(self) -> bool:
        partitions = (self._files.read_text(self._swapping_file) or "").split()
        return not all(
            self._files.exists(f"{self._data}/{PARTITION_COLUMN}={name}")
            for name in partitions
        )

    def _commit(
        self, df: DataFrame, metadata: _TableMetadata, deletes: bool = False
    ) -> None:
        self._files.write_text(self._versions_file, "")
        is_merge = (
            metadata.rewritten
            and not deletes
            and not SchemaChange.between(self.schema(), metadata.schema)
        )
        # A redo copy left over from recovery is only cleaned up when the next redo commit replaces it.
        if is_merge and not self._files.exists(self._redo):
            existing_partitions = (
                name
                for name in metadata.rewritten
                if self._files.exists(f"{self._data}/{PARTITION_COLUMN}={name}")
            )
            self._files.write_text(self._swapping_file, "\n".join(existing_partitions))
            self._overwrite(
                metadata.layout.order(conform_to_schema(df, metadata.stored_schema)),
                whole_table=False,
            )
        else:
            super()._commit(df, metadata, deletes)
        self._files.write_text(self._swapping_file, "")


def _collect_partition_names(df: DataFrame) -> list[str]:
    """Collect the distinct partition names in ``df``: one value per directory, regardless of row count."""
    return [
        row[PARTITION_COLUMN]
        for row in df.select(PARTITION_COLUMN).distinct().collect()
    ]


def _find_fragmented_partitions(df: DataFrame) -> list[str]:
    """Return the partitions that have more files than their row count requires."""
    rows_per_file_df = df.groupBy(PARTITION_COLUMN, "_metadata.file_path").count()
    excess_files = F.count("*") - F.ceil(F.sum("count") / ROWS_PER_SHARE)
    return _collect_partition_names(
        rows_per_file_df.groupBy(PARTITION_COLUMN)
        .agg(excess_files.alias("surplus"))
        .where("surplus > 0")
    )


def _require_unique_keys(source_df: DataFrame, on: Sequence[str]) -> None:
    has_null = F.array_contains(F.array(*(F.col(name).isNull() for name in on)), True)
    invalid_key = (
        source_df.groupBy(*on)
        .agg(F.count("*").alias("_rows"))
        .where((F.col("_rows") > 1) | has_null)
        .first()
    )
    if invalid_key is not None:
        raise ValueError(
            f"cannot merge a source with a null or repeated key: {invalid_key}"
        )


def _upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys_df: DataFrame,
    update_columns: Sequence[str] | None,
) -> tuple[DataFrame, DataFrame]:
    # Join keys are listed from least to most selective, and the join sorts fastest with the most selective first.
    join_keys = keys_df.columns[::-1]
    unmatched_df = target_df.join(keys_df, join_keys, "left_anti")
    if update_columns is not None:
        preserved_columns = [
            name
            for name in source_df.columns
            if name not in (*join_keys, *update_columns)
        ]
        old_values = F.col("_old")
        source_df = (
            source_df.join(
                target_df.select(
                    *join_keys, F.struct(*preserved_columns).alias("_old")
                ),
                join_keys,
                "left",
            )
            .withColumns(
                {
                    name: F.when(old_values.isNull(), F.col(name)).otherwise(
                        old_values[name]
                    )
                    for name in preserved_columns
                }
            )
            .drop("_old")
        )
    return unmatched_df, source_df
