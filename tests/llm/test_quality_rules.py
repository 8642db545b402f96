"""Tests for text statistics against a pure-Python reference, and for host-level filtering."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from rosterline.llm.quality_rules import apply_quality_rules, fit_beta_prior
from tests.llm.corpus import (
    make_documents_df,
    make_records_with_edge_cases,
    random_text,
)
from tests.support import make_df, rows

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force(records):
    for doc_id, text in records:
        data = (text or "").encode()
        words, lines = data.split(), [
            line for line in data.split(b"\n") if line.split()
        ]
        ngrams = list(zip(*(words[offset:] for offset in range(8))))
        ngram_counts = Counter(ngrams)
        repeated_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
        word_chars, n_symbols = len(b"".join(words).decode()), sum(
            map(data.count, b"#*$%&|<>")
        )
        failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
        yield doc_id, len(words), word_chars, n_symbols, len(lines) - len(
            set(lines)
        ), len(repeated_positions), failed


def test_counts_match_brute_force_over_full_texts(spark):
    random = Random(18)
    fragments = ["a ", "a ", "a\n", "b#\t", "a \n \n", "é<\u00a0\x0b"]
    repeated_phrase = random_text(random, 9)
    texts = [
        "".join(random.choices(fragments, k=random.randrange(120))) for _ in range(200)
    ]
    texts += [
        f"{repeated_phrase} {random_text(random, n_filler_words)} {repeated_phrase}"
        for n_filler_words in (41, 42, 100_000)
    ]
    records = make_records_with_edge_cases(
        [
            *texts,
            "a " * 8,
            "a " * 9,
            random_text(random, 19),
            random_text(random, 20),
            "spam " * 100_000,
        ]
    )
    records += [records[0], (None, texts[1])]
    result_df = apply_quality_rules(make_documents_df(spark, records), F.lit(None))
    assert rows(result_df, *COUNT_COLUMNS) == Counter(brute_force(records))
    assert result_df.where("kept = base_failed").isEmpty()


def test_rejects_host_only_with_sufficient_evidence(spark, as_if_large):
    valid_text = random_text(Random(19), 30)
    host_stats = {
        "spam": (80, 100),
        "unlucky": (2, 3),
        None: (9, 10),
        **{f"fair{n}": (n % 5, 30) for n in range(40)},
    }
    records = [
        (1, host, valid_text * (n >= n_failures))
        for host, (n_failures, n_docs) in host_stats.items()
        for n in range(n_docs)
    ]
    result_df = apply_quality_rules(
        make_df(spark, records, "doc_id long, site string, text string"), F.col("site")
    )
    assert set(rows(result_df.where("NOT base_failed"), "host", "kept")) == {
        (host, host != "spam") for host in host_stats
    }
    assert result_df.where("base_failed AND kept").isEmpty()


def test_fit_beta_prior_recovers_true_parameters(spark):
    random = Random(20)
    sampled_hosts = [
        (random.choice([1, 3, 20, 200]), random.betavariate(2, 8)) for _ in range(8000)
    ]
    host_stats = [
        (n_docs, sum(random.random() < failure_rate for _ in range(n_docs)))
        for n_docs, failure_rate in sampled_hosts
    ]
    assert fit_beta_prior(
        make_df(spark, host_stats, "documents long, failures long")
    ) == pytest.approx((2, 8), rel=0.2)


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(make_documents_df(spark, []), F.col("host")).isEmpty()
