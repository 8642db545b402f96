"""Tests for the line-level CRF: marginals against enumeration, and predictions on held-out and edge-case documents."""

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from rosterline.llm.quality_classifier import (
    forward_backward,
    score_quality,
    train_line_crf,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    with_conflicting_columns,
    words,
)
from tests.support import make_df, rows

LABELS_SCHEMA = "doc_id long, quality int"


def good_line(random):
    return " ".join(
        f"{random_text(random, random.randint(4, 12)).capitalize()}."
        for _ in range(random.randint(1, 4))
    )


def bad_line(random):
    tokens = words(random, random.randint(8, 30))
    return random.choice(
        [
            " | ".join(tokens),
            "!! ".join(tokens).upper(),
            "### ".join(tokens),
            f"{tokens[0]} " * 20,
        ]
    )


def generate_text(random, make_line, n_lines=None):
    return "\n".join(make_line(random) for _ in range(n_lines or random.randint(1, 8)))


@pytest.fixture(scope="module")
def model(spark):
    random = Random(4)
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(300)]
    records = [
        (doc_id, generate_text(random, good_line if quality else bad_line))
        for doc_id, quality in labels
    ]
    records += [
        *enumerate(EDGE_CASE_TEXTS[:3], 300),
        (None, "no id"),
        records[0],
        (303, generate_text(random, good_line, 100)),
    ]
    labels += [(300, 1), (301, 0), (302, None), (None, 1), (999, 0), (0, 1), (303, 1)]
    return train_line_crf(
        make_documents_df(spark, records),
        with_conflicting_columns(make_df(spark, labels, LABELS_SCHEMA)),
        max_chains=250,
    )


def test_marginals_match_exhaustive_enumeration():
    lengths, coupling = [1, 4, 2, 6], 1.3
    unary_scores = np.random.default_rng(0).normal(0, 2, sum(lengths))
    good_probs, agreement_probs = [], []
    for chain in np.split(unary_scores, np.cumsum(lengths[:-1])):
        labellings = np.array(list(product((0, 1), repeat=len(chain))))
        agreements = labellings[:, 1:] == labellings[:, :-1]
        weights = np.exp(labellings @ chain + coupling * agreements.sum(axis=1))
        good_probs += list(weights @ labellings / weights.sum())
        agreement_probs += list(weights @ agreements / weights.sum())
    actual = forward_backward(
        unary_scores, np.repeat(range(len(lengths)), lengths), coupling
    )
    assert actual == (pytest.approx(good_probs), pytest.approx(agreement_probs))


def test_classifies_held_out_documents_accurately(spark, model):
    random = Random(5)
    records = [
        (doc_id, generate_text(random, good_line if doc_id % 2 else bad_line))
        for doc_id in range(200)
    ]
    scored_rows = rows(
        score_quality(make_documents_df(spark, records), model), "doc_id", "score"
    )
    assert sum((score >= 0.5) == doc_id % 2 for doc_id, score in scored_rows) >= 198


def test_detects_low_quality_block_in_long_document_and_weights_score_by_line_length(
    spark, model
):
    random = Random(6)
    blocks = [
        generate_text(random, good_line, 20_000),
        generate_text(random, bad_line, 6),
        generate_text(random, good_line, 5),
    ]
    text = "\n\n".join(blocks)
    scored_row = score_quality(make_documents_df(spark, [(1, text)]), model).first()
    predictions = [score >= 0.5 for score in scored_row.line_scores]
    assert predictions[-10:-6] == [False] * 4
    assert sum(previous != current for previous, current in pairwise(predictions)) == 2
    lengths = [len(line.strip()) for line in text.split("\n") if line]
    assert scored_row.score == pytest.approx(
        np.average(scored_row.line_scores, weights=lengths)
    )


def test_scores_every_edge_case_row(spark, model):
    scored_rows = rows(
        score_quality(
            make_documents_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]),
            model,
        ),
        "text",
        "score",
    )
    assert list(scored_rows.values()) == [2] * len(EDGE_CASE_TEXTS)
    assert all(
        0 <= score <= 1 and (score == 0) == (text in EDGE_CASE_TEXTS[:3])
        for text, score in scored_rows
    )
    assert score_quality(make_documents_df(spark, []), model).isEmpty()


def test_model_trained_without_labels_returns_neutral_score(spark):
    corpus_df = make_documents_df(spark, [(1, "some\nlines")])
    assert rows(
        score_quality(
            corpus_df, train_line_crf(corpus_df, make_df(spark, [], LABELS_SCHEMA))
        ),
        "score",
    ) == {(0.5,): 1}
