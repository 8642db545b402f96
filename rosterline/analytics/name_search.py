"""Fuzzy employee name search, covering former names and spelling variants that exact lookups miss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.functions.text import (
    canonical_name,
    within_one_typo,
    typo_blocking_keys,
)
from rosterline.operators.skew import parallelism
from rosterline.operators.staging import keep_greatest
from rosterline.schemas import EMPLOYEE_ID
from rosterline.sources.scratch import Scratch

# Match types, ordered from weakest to strongest.
MATCH_KINDS = ("misspelt", "same_words", "former", "current")


def _with_blocking_keys(names: DataFrame, is_current: Column) -> DataFrame:
    """Explode each ``full_name`` into one row per blocking ``key`` and ``hole``, with its match ``strength``."""

    def build_exact_key(column_name: str) -> Column:
        return F.array(
            F.struct(F.xxhash64(column_name).alias("key"), F.lit("").alias("hole"))
        )

    blocking_keys = {
        "misspelt": typo_blocking_keys(F.col("words")),
        "same_words": F.when(F.col("words").isNotNull(), build_exact_key("words")),
        "former": build_exact_key("full_name"),
        "current": F.when(is_current, build_exact_key("full_name")),
    }
    # Each name explodes into many blocking keys, so partitions must not be sized by input bytes.
    return (
        names.repartition(parallelism(names.sparkSession), "full_name")
        .withColumn("words", canonical_name("full_name"))
        .select(
            "*",
            F.posexplode(F.array(*(blocking_keys[kind] for kind in MATCH_KINDS))).alias(
                "strength", "clues"
            ),
        )
        .select(*names.columns, "strength", F.inline("clues"))
    )


def find_by_name(history: DataFrame, names: DataFrame) -> DataFrame:
    """Return the match type and employee id for each distinct requested ``full_name``.

    ``match`` is the strongest matching type in :data:`MATCH_KINDS`, or null if there is none. If several employees
    match at that strength, the name is ``ambiguous`` and its id is null. Comparing the minimum and maximum id
    detects this, so names are never joined to individual employees.
    """
    scratch = Scratch(history.sparkSession)
    id_bounds = [F.min("lowest").alias("lowest"), F.max("highest").alias("highest")]
    known_names = (
        history.dropna(subset="full_name")
        .groupBy("full_name", F.isnull("valid_to").alias("is_current"))
        .agg(F.min(EMPLOYEE_ID).alias("lowest"), F.max(EMPLOYEE_ID).alias("highest"))
    )
    requested_names = (
        names.dropna(subset="full_name")
        .groupBy("full_name")
        .agg(F.count("*").alias("requests"))
    )
    # With both sides materialized, Spark can broadcast based on actual size or split partitions skewed by a key.
    known_keys = scratch.keep(
        _with_blocking_keys(known_names, F.col("is_current"))
        .groupBy("strength", "key", "hole")
        .agg(*id_bounds)
    )
    requested_keys = scratch.keep(_with_blocking_keys(requested_names, F.lit(True)))
    # A shared blocking key only shows that two names match outside the masked segment (``hole``), so check that too.
    is_match = within_one_typo(F.col("hole"), F.col("known_hole"))
    matches = (
        requested_keys.join(
            known_keys.withColumnRenamed("hole", "known_hole"),
            ["strength", "key"],
            "left",
        )
        .groupBy(
            "full_name",
            "requests",
            F.when(is_match, F.col("strength")).alias("strength"),
        )
        .agg(*id_bounds)
        .withColumns(
            {
                bound: F.when(F.col("strength").isNotNull(), F.col(bound))
                for bound in ("lowest", "highest")
            }
        )
    )
    is_ambiguous = ~F.col("lowest").eqNullSafe(F.col("highest"))
    return keep_greatest(matches, ["full_name"], ["strength"]).select(
        "full_name",
        "requests",
        F.get(F.lit(list(MATCH_KINDS)), "strength").alias("match"),
        F.when(~is_ambiguous, F.col("lowest")).alias(EMPLOYEE_ID),
        is_ambiguous.alias("ambiguous"),
    )
