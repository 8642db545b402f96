"""File stream readers and ``foreachBatch`` helpers for processing micro-batches with batch code."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from rosterline.sources.scratch import Scratch
from rosterline.sources.table import ParquetTable


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )


def find_table_by_path(spark: SparkSession, folder: str) -> ParquetTable | None:
    """Return the table whose root or data directory is ``folder``, or None if there is none."""
    candidates = (
        ParquetTable(spark, path)
        for path in (folder, folder.rstrip("/").removesuffix("/data"))
    )
    return next((table for table in candidates if table.exists()), None)


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subdirectories, oldest file first.

    :class:`ParquetTable` paths are rejected, because deletes rewrite files and their rows would be emitted again.
    """
    if find_table_by_path(spark, folder):
        raise ValueError(
            f"{folder} belongs to a table whose files get rewritten; follow it as a raw log instead"
        )
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(folder, recursiveFileLookup=True)
    )


def read_text_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from the text files in ``folder``, oldest file first."""
    return _create_stream_reader(spark, files_per_batch).text(folder)


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch of a streaming query.

    Attributes:
        name: Identifier that is unique across batches and streams, and stable when replayed after a failure.
        scratch: Temporary storage that is cleaned up when the batch finishes.
    """

    rows: DataFrame
    name: str
    scratch: Scratch


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[MicroBatch], None],
    checkpoint: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. Batches can be replayed, so ``handler`` must be idempotent."""
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with Scratch(spark) as scratch:
            handler(MicroBatch(batch_df, f"{query_id}-{batch_id}", scratch))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()
