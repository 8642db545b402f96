"""Entity resolution: link employee IDs that probably belong to the same person.

Candidate pairs come from blocking keys, such as name plus department. A key's weight decreases as more IDs share it,
and beyond a few dozen IDs no match can reach the confidence threshold, regardless of other evidence. Such keys are
counted and pruned, so a name shared by millions generates no pairs. For the remaining keys, every possible
predecessor is scored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.functions.text import (
    canonical_name,
    label_id,
    within_one_typo,
    typo_blocking_keys,
)
from rosterline.functions.time import DAY, elapsed, null_if_placeholder
from rosterline.operators.hierarchy import find_roots
from rosterline.operators.history import is_active
from rosterline.operators.skew import skew_join, parallelism, split_by_possible_match
from rosterline.operators.staging import keep_greatest
from rosterline.schemas import EMPLOYEE_ID, EVENT_TIME
from rosterline.sources.scratch import Scratch

# Log-odds of a match for each rule when only two IDs share the blocking key.
RULE_WEIGHTS = {
    "double_entry": 3.0,
    "rehire_same_department": 2.5,
    "rehire": 1.0,
    "rehire_misspelt": -0.25,
}
SAME_PAY_WEIGHT = 1.0
UNRELATED_PAY_WEIGHT = -2.0
YEAR_AWAY_WEIGHT = -0.5

# Penalty per month between the two start dates of a duplicate entry.
MONTH_APART_WEIGHT = -1.0

# Log-salary difference at which pay contributes zero to the match score.
_SIMILAR_PAY = 0.15


def _profiles(events: DataFrame) -> DataFrame:
    """Return each ID's start and end times and its first and last non-null attributes.

    ``left_at`` is null unless the last dated event is a delete. Events with placeholder timestamps contribute
    attributes but not dates.
    """

    def event_time_if_not_null(col_name: str) -> Column:
        return F.when(F.col(col_name).isNotNull(), F.col(EVENT_TIME))

    first_last_aggs = [
        agg_fn(col_name, event_time_if_not_null(col_name)).alias(f"{prefix}_{col_name}")
        for prefix, agg_fn in (("first", F.min_by), ("last", F.max_by))
        for col_name in ("full_name", "department", "salary")
    ]
    event_time = null_if_placeholder(EVENT_TIME)
    left_at = F.max_by(F.when(~is_active(), event_time), event_time)
    return events.groupBy(EMPLOYEE_ID).agg(
        F.min(event_time).alias("started_at"),
        left_at.alias("left_at"),
        *first_last_aggs,
    )


def _profiles_by_name(profiles: DataFrame, events: DataFrame) -> DataFrame:
    """Expand each profile to one row per distinct canonical ``name`` in its ID's history."""
    names = (
        events.select(EMPLOYEE_ID, "full_name")
        .distinct()
        .select(EMPLOYEE_ID, canonical_name("full_name").alias("name"))
    )
    return profiles.drop("first_full_name", "last_full_name").join(
        names.distinct(), EMPLOYEE_ID
    )


def _blocking_keys(profiles: DataFrame, offers: bool) -> DataFrame:
    """Return one row per blocking key for matching an ID as a predecessor (``offers=True``) or as a successor."""
    name = F.col("name")
    prefix = "last" if offers else "first"
    department = label_id(f"{prefix}_department")
    rehire_time = F.col("left_at" if offers else "started_at")

    def build_key(
        rule: str,
        timestamp: Column,
        salary_col: str,
        masked_text: Column,
        *key_parts: Column,
    ) -> Column:
        fields = {
            "clue": F.xxhash64(F.lit(rule), *key_parts),
            "rule": F.lit(rule),
            "at": timestamp,
            "hole": masked_text,
        }
        return F.struct(
            *(value.alias(field) for field, value in fields.items()),
            F.log(salary_col).alias("pay"),
        )

    def build_rehire_key(
        rule: str, *key_parts: Column, masked_text: Column | None = None
    ) -> Column:
        return build_key(
            rule,
            rehire_time,
            f"{prefix}_salary",
            F.lit("") if masked_text is None else masked_text,
            *key_parts,
        )

    start_if_salary_known = F.when(
        F.col("first_salary").isNotNull(), F.col("started_at")
    )
    hire_attributes = name, label_id("first_department"), F.col("first_salary")
    exact_keys = F.array(
        build_key(
            "double_entry",
            start_if_salary_known,
            "first_salary",
            F.lit(""),
            *hire_attributes,
        ),
        build_rehire_key("rehire_same_department", name, department),
        build_rehire_key("rehire", name),
    )
    fuzzy_keys = F.transform(
        typo_blocking_keys(name),
        lambda mask: build_rehire_key(
            "rehire_misspelt", mask.key, department, masked_text=mask.hole
        ),
    )
    all_keys = F.when(rehire_time.isNull(), exact_keys).otherwise(
        F.concat(exact_keys, fuzzy_keys)
    )
    keys_df = profiles.dropna(subset="name").select(
        EMPLOYEE_ID, F.inline(all_keys), F.lit(offers).alias("offers")
    )
    return keys_df.dropna(subset="at")


def _candidate_pairs(
    profiles: DataFrame, min_score: float, scratch: Scratch
) -> DataFrame:
    """Pair IDs with earlier IDs on blocking keys that could reach ``min_score``, scoring each pair as ``evidence``."""
    # Each name explodes into many blocking keys, so partitioning by input size would create too few tasks.
    profiles = profiles.repartition(parallelism(profiles.sparkSession), EMPLOYEE_ID)
    keys_df = scratch.keep(
        _blocking_keys(profiles, offers=True).union(
            _blocking_keys(profiles, offers=False)
        )
    )
    is_predecessor = F.col("offers")
    rule_weight = F.create_map(
        *(F.lit(item) for pair in RULE_WEIGHTS.items() for item in pair)
    )[F.col("rule")]
    key_frequency = F.greatest(
        F.count_if(~is_predecessor) - 1, F.count_if(is_predecessor)
    )
    # Most keys have no predecessor and cannot form a pair, so filter them out before aggregating.
    predecessor_keys = keys_df.where(is_predecessor)
    _, matchable_keys = split_by_possible_match(
        keys_df, predecessor_keys, ["clue"], predecessor_keys.count(), scratch
    )
    selective_keys = (
        matchable_keys.select("clue", "rule", EMPLOYEE_ID, "offers")
        .repartition("clue")
        .distinct()
        .groupBy("clue", "rule")
        .agg(
            (rule_weight - F.log(key_frequency)).alias("worth"),
            (F.min(EMPLOYEE_ID) < F.max(EMPLOYEE_ID)).alias("is_shared"),
        )
        .where(F.col("is_shared") & (F.col("worth") + SAME_PAY_WEIGHT >= min_score))
    )
    selective_keys = scratch.keep(selective_keys.select("clue", "worth"))
    _, candidate_keys = split_by_possible_match(
        keys_df, selective_keys, ["clue"], selective_keys.count(), scratch
    )
    keys_df = skew_join(candidate_keys, selective_keys, "clue", "inner")
    predecessors = keys_df.where(is_predecessor).select(
        "clue", F.struct("at", EMPLOYEE_ID, "hole", "pay").alias("earlier")
    )
    is_ordered = F.struct("earlier.at", f"earlier.{EMPLOYEE_ID}") < F.struct(
        "at", EMPLOYEE_ID
    )
    gap_days = elapsed("earlier.at", "at", DAY)
    is_rehire = F.col("rule") != "double_entry"
    pay_score = F.zeroifnull(
        SAME_PAY_WEIGHT
        * (1 - F.abs(F.col("pay") - F.col("earlier.pay")) / _SIMILAR_PAY)
    )
    daily_penalty = F.when(is_rehire, YEAR_AWAY_WEIGHT / 365).otherwise(
        MONTH_APART_WEIGHT / 30
    )
    pairs = keys_df.where(~is_predecessor).join(predecessors, "clue")
    return pairs.where(
        is_ordered & within_one_typo(F.col("hole"), F.col("earlier.hole"))
    ).select(
        EMPLOYEE_ID,
        F.col(f"earlier.{EMPLOYEE_ID}").alias("earlier_id"),
        "rule",
        F.when(is_rehire, gap_days).alias("days_away"),
        (
            F.col("worth")
            + F.greatest(pay_score, F.lit(UNRELATED_PAY_WEIGHT))
            + daily_penalty * gap_days
        ).alias("evidence"),
    )


def link_ids(events: DataFrame, min_confidence: float = 0.5) -> DataFrame:
    """Return one row per ID that probably belongs to the same person as an ``earlier_id``, with match details.

    All names in an ID's history are compared, ignoring case, accents, word order and nicknames. Only the
    highest-scoring link to each ID is kept, so a person's IDs form a chain; ``person_id`` is the first ID in it.
    ``confidence`` ranks the links for manual review. Its weights are hand-tuned because the log contains no
    labeled matches to train on.

    Args:
        events: staged events from one or more source systems.
        min_confidence: minimum confidence for a link. Lower values require scoring more common blocking keys.
    """
    if not 0.05 <= min_confidence < 1:
        raise ValueError("the least confidence must be from 0.05 to below 1")
    spark = events.sparkSession
    min_score = math.log(min_confidence / (1 - min_confidence))
    with Scratch(spark) as scratch:
        events = scratch.keep(events)
        profiles = scratch.keep(_profiles(events))
        scored_pairs = _candidate_pairs(
            scratch.keep(_profiles_by_name(profiles, events)), min_score, scratch
        )
        scored_pairs = scored_pairs.where(F.col("evidence") >= min_score)
        best_matches = keep_greatest(
            scored_pairs, [EMPLOYEE_ID], ["evidence", "earlier_id", "rule"]
        )
        links = Scratch(spark).keep(
            keep_greatest(best_matches, ["earlier_id"], ["evidence", EMPLOYEE_ID])
            .join(
                profiles.select(EMPLOYEE_ID, "last_full_name").toDF(
                    "earlier_id", "earlier_name"
                ),
                "earlier_id",
            )
            .join(
                profiles.select(
                    EMPLOYEE_ID, F.col("first_full_name").alias("full_name")
                ),
                EMPLOYEE_ID,
            )
            .withColumn("confidence", F.round(1 / (1 + F.exp(-F.col("evidence"))), 4))
        )
    person_ids = find_roots(links, EMPLOYEE_ID, "earlier_id").select(
        EMPLOYEE_ID, F.col("top_id").alias("person_id")
    )
    output_cols = [
        "person_id",
        "earlier_id",
        EMPLOYEE_ID,
        "earlier_name",
        "full_name",
        "rule",
        "days_away",
        "confidence",
    ]
    return links.join(person_ids, EMPLOYEE_ID).select(*output_cols)
