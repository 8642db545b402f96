"""Detect benchmark contamination in documents with size-partitioned MinHash containment search.

A short item has near-zero Jaccard similarity to a long document that fully contains it, so no single signature
length works for all sizes. As in LSH Ensemble (Zhu et al., 2016), documents and items are therefore partitioned by
size, and each pair of partitions uses the signature length required by the containment threshold. A signature is a
bottom-k sketch of a document's shingle hashes, so shorter signatures are prefixes of the longest.
Candidates are verified against the actual shingles. Only Spark expressions are used.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterline.llm.expressions import (
    fingerprint,
    let,
    or_empty,
    spaced,
    word_ngrams,
    words_of,
)
from rosterline.llm.workspace import (
    MAX_BROADCAST_ROWS,
    Workspace,
    annotate,
    broadcast_if_small,
)

# A shingle shared by more than this many items is part of a question template and does little to identify an item.
TEMPLATE_ITEMS = 8

_SIZE_PARTITIONS = 31


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Flag documents that contain at least a ``threshold`` fraction of a benchmark item's distinct shingles.

    Words are lowercased runs of letters and digits. An item shorter than ``shingle_words`` is a single shingle,
    which matches any document containing those words consecutively. A text without words matches nothing.
    Items with identical shingles are deduplicated, keeping the smallest id.
    The result depends only on a row's text, so null and duplicate ids need no special handling.

    Args:
        benchmark: benchmark items with ``item_id`` and ``text`` columns.
        miss_rate: maximum false negative probability for an item contained in a document.

    Returns:
        All input columns, plus ``contaminated``, ``n_items``, and the ``item_id`` and ``containment`` of the item
        with the highest containment (ties go to the smallest id; null for a clean document).
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("the threshold and the miss rate must lie between 0 and 1")
    spark = documents.sparkSession
    texts = documents.select(
        fingerprint(or_empty("text")).alias("content"), or_empty("text").alias("text")
    )
    with Workspace(spark) as workspace:
        items = workspace.keep(_distinct_items(benchmark, shingle_words, threshold))
        index = workspace.keep(_build_index(items, miss_rate, workspace))
        widths = _shingle_widths(items) or [shingle_words]
        candidates = workspace.keep(_find_candidates(texts, index, widths))
        matches = Workspace(spark).keep(
            _verify_candidates(candidates, texts, items, widths)
        )
    output_columns = {
        "contaminated": F.col("found.n_items").isNotNull(),
        "n_items": F.coalesce("found.n_items", F.lit(0)),
        "item_id": F.col("found.item_id"),
        "containment": F.col("found.containment"),
    }
    join_condition = fingerprint(or_empty("document.text")) == F.col("found.content")
    return annotate(
        documents, broadcast_if_small(matches), join_condition, output_columns
    )


def plan_signature(min_overlap: int, miss_rate: float) -> tuple[float, int]:
    """Choose signature parameters to find items sharing at least ``min_overlap`` shingles with a document.

    Returns the fraction of the document's hashes to include in its signature, and the minimum number of hits.
    By the Chernoff bound, the probability of fewer hits is then at most ``miss_rate``.
    """
    min_hits = math.ceil(min_overlap / 4)
    cutoff = (min_hits - 1) / min_overlap

    def meets_miss_rate(percent: int) -> bool:
        fraction = percent / 100
        if fraction <= cutoff:
            return False
        divergence = sum(
            p * math.log(p / q)
            for p, q in ((cutoff, fraction), (1 - cutoff, 1 - fraction))
            if p
        )
        return math.exp(-min_overlap * divergence) <= miss_rate

    return bisect_left(range(100), True, key=meets_miss_rate) / 100, min_hits


def _words(text: Column | str) -> Column:
    return words_of(F.lower(text), r"[\p{L}\p{N}\p{M}]+")


def _distinct_items(benchmark: DataFrame, width: int, threshold: float) -> DataFrame:
    words = _words(or_empty("text"))
    shingled = benchmark.select(
        "item_id",
        F.sort_array(F.array_distinct(word_ngrams(words, width))).alias("shingles"),
        F.sort_array(F.array_distinct(word_ngrams(words, width, F.xxhash64))).alias(
            "hashes"
        ),
    )
    items = shingled.groupBy("shingles", "hashes").agg(
        F.min("item_id").alias("item_id")
    )
    return items.withColumns(
        {
            "item": F.xxhash64("hashes"),
            "needed": F.ceil(F.size("shingles") * threshold - 1e-9),
        }
    )


def _shingle_widths(items: DataFrame) -> list[int]:
    """Return the distinct shingle widths, in words. All shingles of an item have the same width."""
    width = F.size(F.split(F.get("shingles", 0), " "))
    return sorted(
        value
        for (value,) in items.where(F.size("shingles") > 0)
        .select(width)
        .distinct()
        .collect()
    )


def _shingles(
    text_col: str, widths: list[int], combine: Callable[..., Column] = spaced
) -> Column:
    if len(widths) == 1:
        return word_ngrams(_words(text_col), widths[0], combine)
    return let(
        _words(text_col),
        lambda words: F.concat(
            *(word_ngrams(words, width, combine) for width in widths)
        ),
    )


def _build_index(items: DataFrame, miss_rate: float, workspace: Workspace) -> DataFrame:
    """Build an inverted index of shingle hashes with the signature parameters of each item's size partition.

    Template shingles are excluded as long as any matching document must still contain an indexed shingle of the
    item. Items are partitioned by the number of indexed shingles that a match is guaranteed to contain.
    """
    hashes = items.select("item", "needed", F.explode("hashes").alias("hash"))
    templates = workspace.keep(
        hashes.groupBy("hash")
        .agg(F.count("*").alias("uses"))
        .where(F.col("uses") > TEMPLATE_ITEMS)
    )
    item_window = Window.partitionBy("item")
    frequency_rank = F.row_number().over(item_window.orderBy(F.desc("uses"), "hash"))
    fractions, hits = zip(
        *(
            plan_signature(2**partition, miss_rate)
            for partition in range(_SIZE_PARTITIONS)
        )
    )
    partition = F.length(F.bin("certain")) - 1
    return (
        hashes.join(broadcast_if_small(templates), "hash", "left")
        .withColumn(
            "left_out", F.col("uses").isNotNull() & (frequency_rank < F.col("needed"))
        )
        .withColumn(
            "certain", F.col("needed") - F.count_if("left_out").over(item_window)
        )
        .where(~F.col("left_out"))
        .withColumns(
            {
                "share": F.get(F.lit(list(fractions)), partition),
                "min_hits": F.get(F.lit(list(hits)), partition),
            }
        )
        .select("hash", "item", "share", "min_hits")
    )


def _find_candidates(
    texts: DataFrame, index: DataFrame, widths: list[int]
) -> DataFrame:
    max_fraction = index.agg(F.max("share")).first()[0] or 0.0

    def build_signature(hashes: Column) -> Column:
        size_bound = F.pow(2, F.ceil(2 * F.log2(F.size(hashes) + 1)) / 2)
        bottom_k = F.slice(hashes, 1, F.ceil(size_bound * max_fraction).cast("int"))
        return F.struct(size_bound.alias("size_bound"), bottom_k.alias("hashes"))

    sorted_hashes = F.sort_array(
        F.array_distinct(_shingles("text", widths, F.xxhash64))
    )
    # Use outer generators to stop Spark from inferring filters that would recompute the signature.
    signatures = texts.select(
        "content", F.inline_outer(F.array(let(sorted_hashes, build_signature)))
    )
    probes = signatures.select(
        "content", "size_bound", F.posexplode_outer("hashes").alias("rank", "hash")
    )
    return (
        _apply_bloom_filter(probes, index)
        .join(broadcast_if_small(index), "hash")
        .where(F.col("rank") < F.col("size_bound") * F.col("share"))
        .groupBy("content", "item", "min_hits")
        .agg(F.count("*").alias("hits"))
        .where("hits >= min_hits")
        .select("content", "item")
    )


def _apply_bloom_filter(probes: DataFrame, index: DataFrame) -> DataFrame:
    """Prune probes with a fixed-size Bloom filter to reduce the shuffle if the index is too large to broadcast."""
    word = F.pmod(F.shiftright("hash", 18), F.lit(MAX_BROADCAST_ROWS))
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    bloom = index.groupBy(word.alias("word")).agg(F.bit_or(mask).alias("bits"))
    return probes.join(
        F.broadcast(bloom),
        (word == F.col("word")) & (mask.bitwiseAND(bloom.bits) == mask),
        "left_semi",
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, items: DataFrame, widths: list[int]
) -> DataFrame:
    """Return one row per contaminated text. Shingles are recomputed only for distinct candidate texts."""
    candidates = broadcast_if_small(candidates)
    candidate_texts = texts.join(candidates, "content", "left_semi").distinct()
    items = broadcast_if_small(
        items.drop("hashes"), 1 + F.octet_length(F.array_join("shingles", "")) / 32
    )
    overlap = F.size(F.array_intersect("held", "shingles"))
    containment = let(
        overlap,
        lambda count: F.when(count >= F.col("needed"), count / F.size("shingles")),
    )
    sort_key = F.when(
        F.col("containment").isNotNull(),
        F.struct((-F.col("containment")).alias("rank"), "item_id"),
    )
    return (
        candidate_texts.select("content", _shingles("text", widths).alias("held"))
        .join(candidates, "content")
        .join(items, "item")
        .select("content", "item_id", containment.alias("containment"))
        .groupBy("content")
        .agg(
            F.count("containment").alias("n_items"),
            F.min(sort_key)["item_id"].alias("item_id"),
            F.max("containment").alias("containment"),
        )
        .where("n_items > 0")
    )
