"""Streaming ingestion of CSV files into the raw log."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from rosterline.schemas import FILE_NAME, ChangeLog
from rosterline.sources.csv_files import select_file_lines, split_lines
from rosterline.sources.raw_log import RawLog
from rosterline.sources.table import ParquetTable
from rosterline.streaming.batches import MicroBatch, for_each_batch


def with_file_names(log: ChangeLog) -> ChangeLog:
    """Return a copy of ``log`` whose schema includes a source file name column."""
    return replace(
        log, schema=StructType([StructField(FILE_NAME, StringType()), *log.schema])
    )


def ingest_csv(
    text: DataFrame,
    raw: RawLog,
    rejects: ParquetTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each micro-batch of files to the raw log as one load, and write malformed lines to ``rejects``.

    Args:
        text: Stream of CSV lines from :func:`rosterline.streaming.batches.read_text_stream`.
        raw: Target raw log, created if missing. Records source file names if defined using :func:`with_file_names`.
    """
    if not raw.table.exists():
        raw.create()
    csv_schema = StructType(
        [field for field in raw.log.batch_schema if field.name != FILE_NAME]
    )

    def ingest_batch(batch: MicroBatch) -> None:
        parsed_df, malformed_df = split_lines(batch.rows, csv_schema, batch.scratch)
        rejects.append(malformed_df, batch.name)
        raw.append(parsed_df.select(*raw.log.batch_schema.names), name=batch.name)

    return for_each_batch(select_file_lines(text), ingest_batch, checkpoint, interval)
