"""Fuzzy matching of templated lines, such as sentences differing only in a date or number, without an all-pairs join.

Such lines share nearly every segment, so the partitioning is refined instead. A bucket holds lines that are identical
outside a few gaps, and each gap has an exact edit budget. A gap is split in half, its edits are distributed between
the halves in every possible way, and a half with no edits becomes part of the bucket key. As in the initial
partitioning, a line is indexed under its own split points and probes with shifted ones.

A line is only compared with the earliest indexed line in a bucket, which is then removed from the bucket. Once no gaps
remain, that line is guaranteed to match. The work therefore scales with the number of lines, and the number of passes
with the logarithm of the line length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.llm.workspace import Workspace, broadcast_if_small

# Gaps up to this size are stored with a bucket's earliest line, to prune most non-matches without fetching full lines.
_SHORT_GAP = 32


def matched_by_halving(
    lines: DataFrame, max_edits: int, verify_pairs: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the position (``place``) of each ``unsettled`` line within ``max_edits`` edits of an earlier line.

    Args:
        lines: distinct lines longer than ``max_edits`` characters, with columns ``place``, ``line`` and
            ``unsettled`` (whether the line still needs to be checked for a match).
        verify_pairs: takes candidate pairs of ``place`` and ``earlier``, then materializes and returns the distinct
            ``place`` values of the pairs that match.
    """
    matches = lines.select("place").limit(0)
    members = _initial_gaps(lines, max_edits)
    with Workspace(lines.sparkSession) as workspace:
        while True:
            for _ in range(max_edits):
                members = _halve_first_gap(members, max_edits)
            buckets = workspace.keep(_candidate_buckets(members, max_edits))
            if buckets.isEmpty():
                return matches
            members = workspace.keep(
                members.join(broadcast_if_small(buckets), "key", "left_semi")
            )
            workspace.release_all_but(members)
            members = _members_after_first_indexed(members, max_edits, workspace)
            new_matches = verify_pairs(
                members.where("unsettled AND hopeful").select("place", "earlier")
            )
            matches, members = matches.union(new_matches), mark_settled(
                members, new_matches
            )


def mark_settled(df: DataFrame, matches: DataFrame) -> DataFrame:
    """Set ``unsettled`` to false for rows whose ``place`` is in ``matches``, which must be materialized and distinct."""
    joined = df.join(
        broadcast_if_small(matches.withColumn("settled", F.lit(True))), "place", "left"
    )
    return joined.withColumn(
        "unsettled", F.col("unsettled") & F.col("settled").isNull()
    ).drop("settled")


def _edit_shift_combinations(max_edits: int) -> Column:
    """Generate one row for each edit count in a segment (``spent``) and each ``shift`` those edits can cause."""
    pairs = (
        (n_edits, shift)
        for n_edits in range(max_edits + 1)
        for shift in range(-n_edits, n_edits + 1)
    )
    structs = (
        F.struct(F.lit(n_edits).alias("spent"), F.lit(shift).alias("shift"))
        for n_edits, shift in pairs
    )
    return F.inline(F.array(*structs))


def _gaps(text: Column, size: Column, n_edits: Column) -> Column:
    """Wrap a segment in a one-gap array, or an empty one if it has no edits. ``size`` is its length in indexed lines."""
    gap = F.struct(text.alias("text"), size.alias("size"), n_edits.alias("edits"))
    return F.when(n_edits > 0, F.array(gap)).otherwise(F.array())


def _members(df: DataFrame, key: Column, gaps: Column, is_indexed: Column) -> DataFrame:
    members = df.select(
        key.alias("key"),
        "place",
        gaps.alias("gaps"),
        is_indexed.alias("indexed"),
        "unsettled",
    )
    return members.where("indexed OR unsettled")


def _initial_gaps(lines: DataFrame, max_edits: int) -> DataFrame:
    """Represent each line as a single gap, with one row per possible edit distance and length of a match."""
    n_edits = F.col("spent")
    size = F.length("line") + F.col("shift")
    exploded = lines.select("*", _edit_shift_combinations(max_edits)).where(n_edits > 0)
    return _members(
        exploded,
        F.xxhash64(size, n_edits),
        _gaps(F.col("line"), size, n_edits),
        F.col("shift") == 0,
    )


def _halve_first_gap(members: DataFrame, max_edits: int) -> DataFrame:
    """Split each member's first gap in every possible way, appending halves that contain edits to its remaining gaps.

    A single-character gap is closed instead of split. Its character either matches one of the probe's, which is added
    to the key, or is removed by an edit. An empty string in the key represents the latter case, which only applies to
    probes whose gap has no more characters than edits.
    """
    text, size, budget = (F.get("gaps", 0)[name] for name in ("text", "size", "edits"))
    n_edits = F.col("spent")
    shift = F.col("shift")
    length = F.col("length")
    half = F.shiftright(size, 1)
    split_pos = half + shift
    halves = (F.left(text, split_pos), half, n_edits), (
        F.substr(text, split_pos + 1),
        size - half,
        budget - n_edits,
    )
    can_split = split_pos.between(0, length) & (
        F.abs(length - shift - size) <= budget - n_edits
    )
    can_close = (shift == 0) & (
        n_edits <= F.coalesce(F.least(budget, length), F.lit(0))
    )
    exploded = members.withColumn("length", F.length(text)).select(
        "*", _edit_shift_combinations(max_edits)
    )
    exact_halves = (F.when(part_edits == 0, part) for part, _, part_edits in halves)
    key_if_closed = F.xxhash64("key", F.substr(text, n_edits + 1, F.lit(1)))
    other_gaps = F.slice("gaps", 2, max_edits)
    return _members(
        exploded.where(F.when(size > 1, can_split).otherwise(can_close)),
        F.when(size > 1, F.xxhash64("key", n_edits, *exact_halves)).otherwise(
            key_if_closed
        ),
        F.when(
            size > 1, F.concat(other_gaps, *(_gaps(*part) for part in halves))
        ).otherwise(other_gaps),
        F.col("indexed") & (shift == 0),
    )


def _candidate_buckets(members: DataFrame, max_edits: int) -> DataFrame:
    """Return the keys of buckets that can still produce a match. A gap identical in all members contains no edits."""
    gap_texts = [F.get("gaps", i)["text"] for i in range(max_edits)]
    gap_hashes = [F.when(text.isNotNull(), F.xxhash64(text)) for text in gap_texts]
    is_candidate = (F.count("*") > 1) & F.max("indexed") & F.max("unsettled")
    for gap_hash in gap_hashes:
        is_candidate &= F.coalesce(F.min(gap_hash) < F.max(gap_hash), F.lit(True))
    return (
        members.groupBy("key")
        .agg(is_candidate.alias("promising"))
        .where("promising")
        .select("key")
    )


def _members_after_first_indexed(
    members: DataFrame, max_edits: int, workspace: Workspace
) -> DataFrame:
    """Return the members that follow the earliest indexed member of their bucket.

    Adds that member's position as ``earlier``, and a ``hopeful`` flag for pairs whose edit distance over the short
    gaps is at most ``max_edits``.
    """
    gaps = [F.get("gaps", i) for i in range(max_edits)]
    short_gaps = F.array(
        *(F.when(gap["size"] <= _SHORT_GAP, gap["text"]) for gap in gaps)
    )
    earliest = F.min(
        F.struct(F.col("place").alias("earlier"), short_gaps.alias("short"))
    ).alias("leader")
    first_indexed = workspace.keep(
        members.where("indexed").groupBy("key").agg(earliest).select("key", "leader.*")
    )
    distances = (
        F.levenshtein(gap["text"], F.col("short")[i]) for i, gap in enumerate(gaps)
    )
    return (
        members.join(broadcast_if_small(first_indexed, F.lit(1 + max_edits)), "key")
        .where("place > earlier")
        .withColumn(
            "hopeful",
            sum(F.coalesce(distance, F.lit(0)) for distance in distances) <= max_edits,
        )
    )
