"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Distinct lines are matched as in Pass-Join (Li et al., 2011): k edits leave one of k + 1 segments intact, so each
line is indexed by its segments and probes the index with the few substrings that could be a segment of a line of
similar length. Only hashes are shuffled until a bucket has two lines. Only Spark expressions are used.

Templated lines produce large buckets. Each line is first compared with the bucket's earliest line, which resolves
true variants in linear time. For the rest, the bucket is split by applying the pigeonhole principle to the alphabet:
an edit affects at most two of 2k + 2 character classes, so matching lines have identical subsequences in at least
two classes. Lines too similar to be separated this way fall back to :mod:`rosterline.llm.segment_halving`, so large
buckets are never compared pairwise.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.llm.edit_distance import within_edit_distance
from rosterline.llm.expressions import fingerprint, has_word, let, or_empty
from rosterline.llm.segment_halving import matched_by_halving, mark_settled
from rosterline.llm.workspace import (
    Workspace,
    annotate,
    broadcast_if_small,
    versioned_texts,
    document_join_condition,
)

# Lines in the same length bin share segment boundaries, which avoids probing separately for each length.
_LENGTH_STEP = 16


def remove_repeated_lines(
    documents: DataFrame,
    max_edits: int = 2,
    min_chars: int = 20,
    max_bucket_size: int = 16,
) -> DataFrame:
    """Remove each line that matches an earlier input line, ordered by ``doc_id`` and line number.

    Lines are split on ``\\n``, and blank lines are always kept. Rows with the same id and text count as one
    document and get the same result; different texts with the same id are ordered by hash. Rows with a null id
    are left unchanged and cause no removals. Null text stays null.

    Args:
        max_edits: maximum number of code point insertions, deletions and substitutions.
        min_chars: shorter lines match only exact duplicates, since a few edits could produce an unrelated line.
        max_bucket_size: maximum number of lines in a bucket for direct pairwise comparison. Its square is the
            limit for pairwise prefiltering after a split. Does not affect the result.

    Returns:
        All input columns, with the remaining lines as ``text``, the line count before removal as ``n_lines``,
        and the removed line counts as ``n_exact_repeats`` and ``n_near_repeats``.
    """
    if not 0 <= max_edits < min(min_chars, _LENGTH_STEP):
        raise ValueError(
            f"max_edits must be less than min_chars and than {_LENGTH_STEP}"
        )
    spark = documents.sparkSession
    lines = (
        versioned_texts(documents)
        .select(
            "doc_id",
            "version",
            F.posexplode(F.split("text", "\n")).alias("number", "line"),
        )
        .where(has_word("line"))
        .select(
            F.struct("doc_id", "version", "number").alias("place"),
            fingerprint("line").alias("content"),
            "line",
        )
        .select("place", "content.*", "line")
    )
    with Workspace(spark) as workspace:
        unique_lines = workspace.keep(_distinct_lines(lines, max_edits, min_chars))
        repeated = broadcast_if_small(
            unique_lines.where("copies > 1").select(
                "high", "low", F.col("place").alias("first")
            )
        )
        exact = (
            lines.join(repeated, ["high", "low"])
            .where("place > first")
            .select("place", F.lit(True).alias("exact"))
        )
        near = _find_near_duplicate_lines(
            unique_lines, lines, max_edits, max_bucket_size, workspace
        ).withColumn("exact", F.lit(False))
        line_numbers = (
            F.when(F.col("exact") == is_exact, F.col("place.number"))
            for is_exact in (True, False)
        )
        removals = (
            exact.union(near)
            .groupBy("place.doc_id", "place.version")
            .agg(*map(F.collect_set, line_numbers))
        )
        removals = Workspace(spark).keep(
            removals.toDF("doc_id", "version", "exact", "near")
        )
    removals = broadcast_if_small(removals, 1 + (F.size("exact") + F.size("near")) / 8)
    return annotate(documents, removals, document_join_condition(), _cleaned_columns())


def _cleaned_columns() -> dict[str, Column]:
    text = F.col("document.text")
    removed_indices = F.concat("found.exact", "found.near")

    def rebuild_text(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
        )
        return F.array_join(
            F.transform(retained_indices, lambda index: F.get(lines, index)), "\n"
        )

    return {
        "text": F.when(removed_indices.isNull(), text).otherwise(
            let(F.split(text, "\n"), rebuild_text)
        ),
        "n_lines": F.when(or_empty(text) == "", 0)
        .otherwise(F.size(F.split(text, "\n")))
        .cast("long"),
        "n_exact_repeats": F.coalesce(F.array_size("found.exact"), F.lit(0)).cast(
            "long"
        ),
        "n_near_repeats": F.coalesce(F.array_size("found.near"), F.lit(0)).cast("long"),
    }


def _distinct_lines(lines: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """Return each distinct line's first position, count and keys. The first ``max_edits + 1`` are index keys."""
    length = F.col("length")
    length_bin, lower_bin = (
        F.greatest(n - n % _LENGTH_STEP, F.lit(min_chars))
        for n in (length, length - max_edits)
    )
    lower_keys = F.when(
        lower_bin < length_bin, _segment_keys(lower_bin, max_edits)
    ).otherwise(F.array())
    keys = F.when(
        length >= min_chars,
        F.array_distinct(F.concat(_segment_keys(length_bin, max_edits), lower_keys)),
    )
    return (
        lines.withColumn("length", F.length("line"))
        .groupBy("high", "low", "length", keys.alias("keys"))
        .agg(F.min("place").alias("place"), F.count("*").alias("copies"))
    )


def _segment_keys(length_bin: Column, max_edits: int) -> Column:
    """Return the hashes of a line's segments for a length bin, followed by those of the shifted probe substrings.

    At least one intact segment has no more edits than segments before it, and likewise after it. Each segment is
    therefore anchored to the nearer end of the line, and shifts by at most the number of segments to that end.
    """
    width = F.floor(length_bin / (max_edits + 1)).cast("int")
    probes = []
    for segment in range(max_edits + 1):
        from_start = segment <= max_edits - segment
        max_shift = min(segment, max_edits - segment)
        start = (
            width * max_shift
            if from_start
            else F.col("length") - width * (max_shift + 1)
        )
        for shift in range(-max_shift, max_shift + 1):
            substring = F.substring("line", start + shift + 1, width)
            probes.append(
                (shift != 0, F.xxhash64(length_bin, F.lit(segment), substring))
            )
    return F.array(*(key for _, key in sorted(probes, key=lambda probe: probe[0])))


def _find_near_duplicate_lines(
    unique_lines: DataFrame,
    lines: DataFrame,
    max_edits: int,
    max_bucket_size: int,
    workspace: Workspace,
) -> DataFrame:
    """Return the positions of distinct lines that are within ``max_edits`` edits of an earlier line."""
    postings = unique_lines.select(
        "place", "length", F.posexplode("keys").alias("number", "key")
    )
    postings = postings.select(
        "key", "place", "length", (F.col("number") <= max_edits).alias("indexed")
    )
    buckets = postings.groupBy("key").agg(
        F.count("*").alias("size"), F.max("indexed").alias("indexed")
    )
    buckets = buckets.where("size > 1 AND indexed").select(
        "key", (F.col("size") > max_bucket_size).alias("crowded")
    )
    members = workspace.keep(
        postings.join(broadcast_if_small(workspace.keep(buckets)), "key")
    )
    candidate_positions = broadcast_if_small(
        workspace.keep(members.select("place").distinct())
    )
    texts = workspace.keep(
        lines.join(candidate_positions, "place", "left_semi")
        .select("place", "line")
        .distinct()
    )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        earlier = texts.toDF("earlier", "earlier_line")
        text_pairs = pairs.distinct().join(earlier, "earlier").join(texts, "place")
        matches = text_pairs.where(
            within_edit_distance(F.col("line"), F.col("earlier_line"), max_edits)
        )
        return workspace.keep(matches.select("place").distinct())

    small_buckets = members.where("NOT crowded")
    large_buckets = members.where("crowded")
    earliest = workspace.keep(
        large_buckets.groupBy("key").agg(
            F.min(F.struct("place", "length")).alias("first")
        )
    )
    either_indexed = F.col("later.indexed") | F.col("earlier.indexed")
    earliest_pairs = _candidate_pairs(
        large_buckets,
        broadcast_if_small(earliest.select("key", "first.*")),
        max_edits,
        F.lit(True),
    )
    duplicates = verify_pairs(
        _candidate_pairs(small_buckets, small_buckets, max_edits, either_indexed).union(
            earliest_pairs
        )
    )
    if earliest.isEmpty():
        return duplicates
    sub_buckets = workspace.keep(
        _split_by_character_class(large_buckets, texts, max_edits)
    )
    hot_keys = workspace.keep(
        sub_buckets.groupBy("key").count().where(F.col("count") > max_bucket_size**2)
    )
    if hot_keys.isEmpty():
        return duplicates.union(
            verify_pairs(
                _screened_pairs(
                    sub_buckets.withColumn("templated", F.lit(False)),
                    duplicates,
                    max_edits,
                )
            )
        )
    hot_keys = broadcast_if_small(hot_keys)
    templated = workspace.keep(
        sub_buckets.join(hot_keys, "key")
        .select("place", F.lit(True).alias("templated"))
        .distinct()
    )
    templated = broadcast_if_small(templated)
    small_sub_buckets = (
        sub_buckets.join(hot_keys, "key", "left_anti")
        .join(templated, "place", "left")
        .fillna({"templated": False})
    )
    duplicates = workspace.keep(
        duplicates.union(
            verify_pairs(_screened_pairs(small_sub_buckets, duplicates, max_edits))
        )
    )
    fallback_lines = workspace.keep(
        mark_settled(
            texts.join(templated, "place").withColumn("unsettled", F.lit(True)),
            duplicates,
        )
    )
    return duplicates.union(matched_by_halving(fallback_lines, max_edits, verify_pairs))


def _screened_pairs(
    sub_buckets: DataFrame, duplicates: DataFrame, max_edits: int
) -> DataFrame:
    """Return prefiltered candidate pairs for unmatched lines. Pairs of templated lines are left to segment halving."""
    # One edit changes at most two character unigram occurrences and four bigram occurrences.
    is_similar = (_parity_distance("singles") <= 2 * max_edits) & (
        _parity_distance("doubles") <= 4 * max_edits
    )
    shares_bucket = F.arrays_overlap("later.buckets", "earlier.buckets")
    both_templated = F.col("later.templated") & F.col("earlier.templated")
    unmatched = sub_buckets.join(broadcast_if_small(duplicates), "place", "left_anti")
    return _candidate_pairs(
        unmatched, sub_buckets, max_edits, ~both_templated & is_similar & shares_bucket
    )


def _parity_distance(parity_col: str) -> Column:
    return F.bit_count(
        F.col(f"later.{parity_col}").bitwiseXOR(F.col(f"earlier.{parity_col}"))
    )


def _candidate_pairs(
    later: DataFrame, earlier: DataFrame, max_edits: int, condition: Column
) -> DataFrame:
    is_ordered = F.col("later.place") > F.col("earlier.place")
    similar_length = F.abs(F.col("later.length") - F.col("earlier.length")) <= max_edits
    joined = (
        later.alias("later")
        .join(earlier.alias("earlier"), "key")
        .where(similar_length & condition & is_ordered)
    )
    return joined.select("later.place", F.col("earlier.place").alias("earlier"))


def _split_by_character_class(
    large_buckets: DataFrame, texts: DataFrame, max_edits: int
) -> DataFrame:
    """Emit one key per line and pair of character classes, along with the line's original large ``buckets``.

    ``singles`` and ``doubles`` are parity bitmaps, with a bit flipped per character unigram and bigram respectively.
    """
    num_classes = 2 * max_edits + 2

    def parity_bitmap(values: Column) -> Column:
        def flip_bit(bits: Column, value: Column) -> Column:
            return bits.bitwiseXOR(
                F.call_function(
                    "shiftleft", F.lit(1).cast("long"), F.pmod(value, F.lit(61))
                )
            )

        return F.aggregate(values, F.lit(0).cast("long"), flip_bit)

    def build_profile(codes: Column) -> Column:
        def hash_subsequence(class_id: int) -> Column:
            return F.xxhash64(
                F.lit(class_id),
                F.filter(codes, lambda code: code % num_classes == class_id),
            )

        bigrams = F.transform(
            codes, lambda code, index: F.hash(code, F.get(codes, index + 1))
        )
        class_hashes = F.array(*map(hash_subsequence, range(num_classes))).alias(
            "readings"
        )
        return F.struct(
            class_hashes,
            parity_bitmap(codes).alias("singles"),
            parity_bitmap(bigrams).alias("doubles"),
        )

    code_points = F.transform(F.split("line", ""), lambda character: F.ascii(character))
    class_hashes = F.col("profile.readings")
    keys = (
        F.xxhash64(class_hashes[i], class_hashes[j])
        for i, j in combinations(range(num_classes), 2)
    )
    lines = (
        large_buckets.groupBy("place", "length")
        .agg(F.collect_list("key").alias("buckets"))
        .join(texts, "place")
    )
    return lines.withColumn("profile", let(code_points, build_profile)).select(
        F.explode(F.array(*keys)).alias("key"),
        "place",
        "length",
        "buckets",
        "profile.singles",
        "profile.doubles",
    )
