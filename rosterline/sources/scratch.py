"""Scratch storage for intermediate results, under the shared directory set by ``spark.checkpoint.dir``.

Results that are reused or that feed the next iteration of a loop are checkpointed as Parquet.
Unlike cached data, they survive executor loss and support column pruning in later steps.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession

from rosterline.sources.files import HadoopFileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rosterline-"))
    return sc.getCheckpointDir()


class Scratch:
    """Temporary directory private to one job.

    As a context manager, it is deleted on exit. Otherwise it is deleted when the Spark application ends.
    Do not use a ``with`` block if the function returns a DataFrame that still reads from the directory.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = (
            f"{get_checkpoint_dir(spark).rstrip('/')}/rosterline-{uuid.uuid4().hex}"
        )
        self._files = HadoopFileSystem(spark, self._folder)
        self._files.make_temporary_folder(self._folder)
        self._kept: dict[DataFrame, str] = {}

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        self._files.discard(self._folder)

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Eagerly checkpoint ``df`` to Parquet and return it with its lineage truncated."""
        path = self.path(uuid.uuid4().hex)
        df.write.parquet(path)
        checkpoint_df = self._spark.read.schema(df.schema).parquet(path)
        self._kept[checkpoint_df] = path
        return checkpoint_df

    def release_all_but(self, retained_df: DataFrame) -> None:
        """Delete this directory's checkpoints except ``retained_df``, e.g. those from earlier loop iterations."""
        for df in [df for df in self._kept if df is not retained_df]:
            self._files.discard(self._kept.pop(df))

    def keep_measured(self, df: DataFrame, **metrics: Column) -> tuple[DataFrame, Row]:
        """Checkpoint ``df`` with :meth:`keep` and return it along with a row of the given aggregate metrics."""
        checkpoint_df = self.keep(df)
        return (
            checkpoint_df,
            checkpoint_df.agg(
                *(metric.alias(name) for name, metric in metrics.items())
            ).first(),
        )
