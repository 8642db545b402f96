"""Tests for odd sketch estimates against exact Jaccard similarity, and near-duplicate groups against brute force."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rosterline.llm.components import connected_components
from rosterline.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from rosterline.llm.odd_sketch import (
    ShingleSimilarity,
    band_keys,
    estimated_similarity,
    min_hashes,
    odd_sketches,
)
from rosterline.llm.workspace import Workspace
from tests.llm.corpus import (
    make_documents_df,
    make_records_with_edge_cases,
    random_text,
    replace_random_words,
)
from tests.support import make_df, rows


def connected_component_ids(edges):
    components = defaultdict(set)
    for src, dst in edges:
        merged = components[src] | components[dst] | {src, dst}
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force(records):
    def extract_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        } - {()}

    shingle_sets = [(doc_id, extract_shingles(text)) for doc_id, text in records]
    pairs = combinations(
        [
            (doc_id, shingles)
            for doc_id, shingles in shingle_sets
            if shingles and doc_id is not None
        ],
        2,
    )
    group_ids = connected_component_ids(
        (a, b)
        for (a, left), (b, right) in pairs
        if 4 * len(left & right) >= 3 * len(left | right)
    )
    return Counter(
        (
            doc_id,
            len(shingles),
            group_ids.get(doc_id, doc_id),
            group_ids.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, shingles in shingle_sets
    )


def test_pairs_at_threshold_share_an_lsh_band_and_have_accurate_estimates(spark):
    random = np.random.default_rng(2)
    similarity = ShingleSimilarity()
    shingle_hashes = random.integers(2**64, size=(2000, 80), dtype=np.uint64)
    left, right = (
        np.stack([min_hashes(hashes) for hashes in side])
        for side in (shingle_hashes[:, :70], shingle_hashes[:, 10:])
    )
    assert (
        (
            band_keys(left, similarity.band_rows)
            == band_keys(right, similarity.band_rows)
        )
        .any(axis=1)
        .all()
    )
    pairs_df = make_df(
        spark,
        zip(odd_sketches(left).tolist(), odd_sketches(right).tolist()),
        "a array<long>, b array<long>",
    )
    estimate = estimated_similarity(pairs_df.a, pairs_df.b)
    stats = pairs_df.agg(
        F.avg(estimate),
        F.stddev(estimate),
        F.every(similarity.may_be_alike(pairs_df.a, pairs_df.b)),
    ).first()
    assert stats == (
        pytest.approx(0.75, abs=0.005),
        pytest.approx(0.03, abs=0.005),
        True,
    )


@pytest.mark.parametrize("large", [False, True], ids=["broadcast", "shuffled"])
def test_groups_match_brute_force(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    random = Random(21)
    original = random_text(random, 120)
    boilerplate = random_text(random, 80)
    long_text = random_text(random, 30_000)
    edit_chain = [random_text(random, 100)]
    for _ in range(25):
        edit_chain.append(replace_random_words(random, edit_chain[-1], 2))
    texts = [
        *edit_chain,
        *(
            replace_random_words(random, original, random.randrange(7))
            for _ in range(80)
        ),
    ]
    texts += [
        f"{boilerplate} {random_text(random, random.randrange(8, 40))}"
        for _ in range(60)
    ]
    texts += [
        "a b c d e f g h",
        "a b c d e f g",
        "a b c d e f",
        "Two Words",
        "two\twords",
        "É x",
        "é x",
        "",
        "one",
    ]
    records = make_records_with_edge_cases(
        [*texts, long_text, replace_random_words(random, long_text, 100)]
    )
    records += [records[0], (None, original), (records[1][0], "a b c d e f")]
    assert rows(
        group_near_duplicates(make_documents_df(spark, records))
    ) == brute_force(records)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    corpus_df = make_documents_df(
        spark, [(2, "a b"), (1, "A B"), (3, None), (4, None), (None, "a b")]
    )
    assert rows(drop_near_duplicates(corpus_df)) == rows(
        corpus_df.where("doc_id IS DISTINCT FROM 2")
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_connected_components_on_long_paths_and_large_star_graphs(spark):
    edges = [
        *pairwise(range(40)),
        *pairwise(Random(22).sample(range(100, 160), 60)),
        (7, 7),
        (1, 0),
    ]
    edges += [(999, leaf) for leaf in range(200, 500)]
    with Workspace(spark) as workspace:
        actual = rows(
            connected_components(
                make_df(spark, edges, "one long, other long"), workspace
            )
        )
    assert actual == Counter(
        pair for pair in connected_component_ids(edges).items() if pair[0] != pair[1]
    )
