"""Tests for size-based broadcast hints, top-k selection and scratch file cleanup."""

from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

from rosterline.llm.line_dedup import remove_repeated_lines
from rosterline.llm.workspace import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    most_frequent,
)
from rosterline.sources.scratch import get_checkpoint_dir
from tests.llm.corpus import make_documents_df
from tests.support import plan, list_parquet_files


def test_broadcasts_only_within_size_limit(spark):
    df = spark.range(10)
    assert "broadcast" in plan(broadcast_if_small(df), "extended")
    assert "broadcast" not in plan(
        broadcast_if_small(df, F.lit(MAX_BROADCAST_ROWS)), "extended"
    )


def test_most_frequent_matches_full_sort(spark):
    counts_df = spark.range(2000).selectExpr(
        "id AS key", "1000 DIV (1 + id % 1500) AS uses"
    )
    for limit in (1, 40, 5000):
        expected_df = (
            counts_df.where("uses > 0").orderBy(F.desc("uses"), "key").limit(limit)
        )
        assert (
            most_frequent(counts_df, "uses", "key", limit).collect()
            == expected_df.collect()
        )


def test_operator_retains_only_checkpoint_files_backing_its_result(spark):
    checkpoint_dir = urlparse(get_checkpoint_dir(spark)).path
    files_before = list_parquet_files(checkpoint_dir)
    result_df = remove_repeated_lines(
        make_documents_df(
            spark, [(1, "a line that comes twice"), (2, "a line that comes twice!")]
        )
    )
    assert list_parquet_files(checkpoint_dir) - files_before == {
        Path(urlparse(path).path) for path in result_df.inputFiles()
    }
