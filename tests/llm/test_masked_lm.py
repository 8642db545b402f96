"""Tests for the masked language model's gradient, probabilities and sensitivity to word order."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from rosterline.llm.masked_lm import (
    build_vocabulary,
    score_pseudo_likelihood,
    train_masked_lm,
)
from rosterline.llm.window_network import WindowNetwork
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_text
from tests.support import rows


def random_walk_words(random, length):
    """Generate a word sequence in which each word has only two possible successors."""
    positions = np.cumsum([random.randrange(20), *random.choices((1, 3), k=length - 1)])
    return [f"w{pos % 20}" for pos in positions]


@pytest.fixture(scope="module")
def model(spark):
    random = Random(7)
    texts = [
        *(" ".join(random_walk_words(random, 2000)) for _ in range(400)),
        *EDGE_CASE_TEXTS,
    ]
    return train_masked_lm(
        make_documents_df(spark, [*enumerate(texts), (None, texts[0])]).coalesce(2),
        epochs=2,
    )


def test_gradient_matches_finite_differences():
    random = np.random.default_rng(1)
    network = WindowNetwork(symbols=5, classes=4, radius=2, embedding=3, hidden=6)
    parameters = random.normal(
        0, 0.5, len(network.initial_parameters(np.full(4, 0.25)))
    )
    examples = random.integers(5, size=(9, 4)), random.integers(4, size=9)

    def loss(weights):
        return -network.log_probabilities(weights, *examples).mean()

    numerical_gradient = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-6
        for step in 1e-6 * np.eye(len(parameters))
    ]
    assert network.gradient(parameters, *examples) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_pseudo_perplexity_is_low_for_held_out_text_and_high_for_shuffled_text(
    spark, model
):
    random = Random(8)
    tokens = random_walk_words(random, 300_000)
    records = [(1, " ".join(tokens)), (2, " ".join(random.sample(tokens, 1000)))]
    held_out, shuffled = (
        score_pseudo_likelihood(make_documents_df(spark, records), model)
        .orderBy("doc_id")
        .collect()
    )
    assert held_out.n_tokens == len(tokens)
    # A perplexity below 2 is only possible with context from both sides.
    assert held_out.pseudo_perplexity < 1.8
    assert shuffled.pseudo_perplexity > 20


def test_score_sums_log_probabilities_of_individually_masked_tokens(spark, model):
    vocabulary = model.vocabulary
    rank_by_word = {
        word: rank for rank, word in enumerate(vocabulary.words.to_pylist())
    }

    def compute_expected_score(text):
        ranks = [
            rank_by_word.get(word.decode(), len(rank_by_word))
            for word in (text or "").encode().split()
        ]
        padded = [0, 0, *vocabulary.symbols[ranks], 0, 0]
        total = 0.0
        for pos, rank in enumerate(ranks):
            context = np.array([padded[pos : pos + 2] + padded[pos + 3 : pos + 5]])
            (class_log_prob,) = model.network.log_probabilities(
                model.parameters, context, vocabulary.classes[[rank]]
            )
            total += class_log_prob + vocabulary.within_class[rank]
        return len(ranks), pytest.approx(total, abs=1e-3)

    texts = [*EDGE_CASE_TEXTS, "w1 w2  w5\nunseen w9", "w1 w2  w5\nunseen w9"]
    scored_rows = score_pseudo_likelihood(
        make_documents_df(spark, enumerate(texts)).coalesce(1), model
    ).collect()
    assert [(row.n_tokens, row.log_likelihood) for row in sorted(scored_rows)] == list(
        map(compute_expected_score, texts)
    )
    assert all(
        (row.pseudo_perplexity is None) == (row.n_tokens == 0) for row in scored_rows
    )


def test_within_class_probabilities_sum_to_one(spark):
    text = f"{random_text(Random(9), 5000)} {'x' * 100} " * 2
    vocabulary = build_vocabulary(
        make_documents_df(spark, [(1, text)]), size=200, classes=8, context_words=10
    )
    class_totals = np.bincount(
        vocabulary.classes[:-1], np.exp(vocabulary.within_class[:-1])
    )
    assert class_totals == pytest.approx(np.ones(7))
    word_counts = Counter(text.split())
    frequent_words = set(vocabulary.words.to_pylist())
    assert len(frequent_words) == 200
    assert dict(vocabulary.counts.collect()) == word_counts
    n_rare_tokens = sum(
        count for word, count in word_counts.items() if word not in frequent_words
    )
    assert math.exp(-vocabulary.within_class[-1]) == pytest.approx(n_rare_tokens + 1)


@pytest.mark.parametrize("large", [False, True], ids=["broadcast", "shuffled"])
def test_scores_rare_and_long_words_by_corpus_frequency(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    oov_counts = {"x" * 100: 40, "seven": 7, "tied": 7, "twice": 2, "once": 1}
    corpus = " ".join(Counter({"the": 30, "a": 7, **oov_counts}).elements())
    model = train_masked_lm(make_documents_df(spark, [(1, corpus)]), vocabulary_size=2)
    vocabulary = model.vocabulary

    def compute_log_likelihood(words):
        ranks = [{"the": 0, "a": 1}.get(word, 2) for word in words]
        padded = [0, 0, *vocabulary.symbols[ranks], 0, 0]
        contexts = np.array(
            [
                padded[pos : pos + 2] + padded[pos + 3 : pos + 5]
                for pos in range(len(words))
            ]
        )
        class_log_probs = model.network.log_probabilities(
            model.parameters, contexts, vocabulary.classes[ranks]
        )
        oov_probs = [
            oov_counts.get(word, 1) / (sum(oov_counts.values()) + 1)
            for word, rank in zip(words, ranks)
            if rank == 2
        ]
        return pytest.approx(
            float(class_log_probs.sum()) + sum(map(math.log, oov_probs)), abs=1e-3
        )

    records = [
        (None, "twice"),
        (None, "twice"),
        (None, "a tied"),
        (1, "seven"),
        (1, "the seven seven"),
        (1, corpus),
    ]
    records += enumerate([*oov_counts, "unseen", "the"], 2)
    scored_rows = (
        score_pseudo_likelihood(make_documents_df(spark, records), model)
        .orderBy("doc_id", "n_tokens")
        .collect()
    )
    expected = [
        (doc_id, len(text.split()), compute_log_likelihood(text.split()))
        for doc_id, text in records
    ]
    assert [row[:3] for row in scored_rows] == expected


def test_training_on_empty_corpus_returns_usable_model(spark):
    empty_df = make_documents_df(spark, [])
    model = train_masked_lm(empty_df)
    assert score_pseudo_likelihood(empty_df, model).isEmpty()
    assert rows(
        score_pseudo_likelihood(make_documents_df(spark, [(None, "a b")]), model)
    ) == {(None, 2, 0.0, 1.0): 1}
