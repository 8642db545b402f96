"""Helpers to materialise the intermediate tables of corpus jobs and join annotations back to documents."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.llm.expressions import or_empty
from rosterline.operators.skew import MAX_BROADCAST_KEYS_SETTING
from rosterline.sources.scratch import Scratch

MAX_BROADCAST_ROWS = 500_000

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace(Scratch):
    """Scratch space that cleans up each step's shuffle files as soon as its result is materialised.

    A job then needs disk space for its largest step rather than for all steps combined.
    """

    def keep(self, df: DataFrame) -> DataFrame:
        conf = df.sparkSession.conf
        previous_value = conf.get(_RELEASE_SHUFFLES)
        conf.set(_RELEASE_SHUFFLES, "true")
        try:
            return super().keep(df)
        finally:
            conf.set(_RELEASE_SHUFFLES, previous_value)


def broadcast_if_small(df: DataFrame, row_weight: Column | None = None) -> DataFrame:
    """Add a broadcast hint to a materialised table if its measured size is within the limit.

    A larger table is shuffled. Because it is materialised, adaptive query execution can split skewed join keys.

    Args:
        row_weight: for variable-size rows, the size of each relative to a row of a few numeric columns.
    """
    limit = int(
        df.sparkSession.conf.get(MAX_BROADCAST_KEYS_SETTING, str(MAX_BROADCAST_ROWS))
    )
    size = (
        df.count() if row_weight is None else df.agg(F.sum(row_weight)).first()[0] or 0
    )
    return F.broadcast(df) if size <= limit else df


def most_frequent(df: DataFrame, count_col: str, key_col: str, limit: int) -> DataFrame:
    """Return the rows of a materialised table with the highest positive counts, breaking ties by ascending key.

    A plain top-k sends k rows from every partition to one task, so a histogram of the counts prunes most rows first.
    """
    bucket = F.floor(8 * F.log2(count_col))
    histogram = sorted(
        df.where(F.col(count_col) > 0).groupBy(bucket).agg(F.count("*")).collect(),
        reverse=True,
    )
    running_totals = accumulate(row_count for _, row_count in histogram)
    min_bucket = next(
        (
            bucket_id
            for (bucket_id, _), total in zip(histogram, running_totals)
            if total >= limit
        ),
        0,
    )
    return (
        df.where(bucket >= min_bucket).orderBy(F.desc(count_col), key_col).limit(limit)
    )


def versioned_texts(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and a ``version`` hash that distinguishes an id's texts, dropping null ids."""
    text = or_empty("text")
    df = documents.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(text).alias("version"),
        text.alias("text"),
    )
    return df.where(F.col("doc_id").isNotNull())


def document_join_condition() -> Column:
    """Return the :func:`annotate` join condition for annotations keyed as in :func:`versioned_texts`."""
    same_text = F.xxhash64(or_empty("document.text")) == F.col("found.version")
    return (F.col("document.doc_id") == F.col("found.doc_id")) & same_text


def annotate(
    documents: DataFrame,
    annotations_df: DataFrame,
    on: Column,
    columns: Mapping[str, Column],
) -> DataFrame:
    """Left join annotations to the documents and add ``columns``, replacing any of the same name.

    Expressions refer to the two sides as ``document`` and ``found``. At most one annotation may match a row.
    """
    existing = {
        name.lower(): F.col(f"document.`{name.replace('`', '``')}`")
        for name in documents.columns
    }
    added = {name: value.alias(name) for name, value in columns.items()}
    return (
        documents.alias("document")
        .join(annotations_df.alias("found"), on, "left")
        .select(*(existing | added).values())
    )
