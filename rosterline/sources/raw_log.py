"""Append-only log of raw change events, as received from the source."""

from __future__ import annotations

import logging
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterline.functions.time import MICROSECOND, in_utc, moment
from rosterline.operators.staging import filter_by_ingestion_time
from rosterline.schemas import EMPLOYEES, ChangeLog
from rosterline.sources.files import HadoopFileSystem
from rosterline.sources.layout import Layout
from rosterline.sources.schema_sync import SchemaChange, conform_to_schema
from rosterline.sources.table import ParquetTable

logger = logging.getLogger(__name__)


class RawLog:
    """Reader and writer for the raw log at a given location.

    The log is either a table managed through :meth:`create` or a read-only set of externally written
    Parquet files. The table is partitioned by ingestion month, because incremental runs filter on
    ingestion time, and sorted by event time.
    """

    def __init__(
        self, spark: SparkSession, location: str, log: ChangeLog = EMPLOYEES
    ) -> None:
        self.spark = spark
        self.log = log
        self.table = ParquetTable(spark, location)

    def read(
        self, after: datetime | None = None, until: datetime | None = None
    ) -> DataFrame:
        """Read rows with an ingestion time in ``(after, until]``, using the declared schema."""
        if self.table.exists():
            stored_df = self.table.read_range(
                after and after + MICROSECOND, until and until + MICROSECOND
            )
            return conform_to_schema(stored_df, self.log.schema)
        return filter_by_ingestion_time(
            self.spark.read.schema(self.log.schema).parquet(self.table.path),
            after,
            until,
            self.log,
        )

    def stored_columns(self) -> list[str]:
        """Return the stored column names, regardless of the declared schema.

        For externally written data, the columns are inferred from a single file.
        """
        if self.table.exists():
            return self.table.schema().names
        return self.spark.read.parquet(self.table.path).columns if self.size() else []

    def size(self) -> int:
        """Return the size of the log in bytes."""
        return HadoopFileSystem(self.spark, self.table.path).size(self.table.path)

    def last_arrival(self) -> datetime | None:
        return self.read().agg(F.max(self.log.arrival)).first()[0]

    def create(self, df: DataFrame | None = None) -> None:
        """Create or replace the table, either empty or from ``df``, which must include ingestion times."""
        if df is None:
            df = conform_to_schema(self.spark.range(0), self.log.schema)
        layout = Layout.by_time(self.log.arrival, sort=[self.log.time], shuffle=False)
        self.table.replace(_enforce_schema(df, self.log.schema), layout)

    def stamp(
        self, batch_df: DataFrame, loaded_at: datetime | None = None
    ) -> DataFrame:
        """Validate a batch's schema and add the same ingestion time to every row, defaulting to the current time."""
        ingestion_time = moment(loaded_at or datetime.now(timezone.utc))
        return _enforce_schema(batch_df, self.log.batch_schema).withColumn(
            self.log.arrival, ingestion_time
        )

    def append(
        self,
        batch_df: DataFrame,
        loaded_at: datetime | None = None,
        name: str | None = None,
    ) -> None:
        """Atomically append a batch without modifying existing files.

        Args:
            loaded_at: Ingestion time of every row; defaults to the current time. It must be later than all
                previous batches, or incremental runs could miss this one.
            name: Batch identifier. A batch already in the log is skipped, making retries idempotent.
        """
        if not self.table.exists():
            raise FileNotFoundError(
                f"there is no raw table at {self.table.path}; create it first"
            )
        if name is not None and self.table.has_batch(name, prefix="????-??_"):
            logger.warning(
                "skipping the load %s, which %s has received before",
                name,
                self.table.path,
            )
            return
        loaded_at = in_utc(loaded_at or datetime.now(timezone.utc))
        timestamped_df = self.stamp(batch_df, loaded_at)
        if not self.read(after=loaded_at - MICROSECOND).isEmpty():
            raise ValueError(f"the log already has a load at or after {loaded_at}")
        self.table.append(
            timestamped_df, f"{loaded_at:%Y-%m}_{name or uuid.uuid4().hex}"
        )


def _enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema``, raising if the column names differ or a type cannot be safely widened."""
    change = SchemaChange.between(df.schema, schema)
    mismatches = {
        "missing": change.added,
        "unexpected": change.dropped,
        "mistyped": change.converted,
    }
    if any(mismatches.values()):
        details = "; ".join(
            f"{kind}: {', '.join(names)}" for kind, names in mismatches.items() if names
        )
        raise ValueError(f"the rows do not fit the raw log's columns ({details})")
    return conform_to_schema(df, schema)
