"""Tests for URL rule matching, and for the character n-gram models against a reference formula and held-out data."""

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rosterline.llm.queries import URL_RULES
from rosterline.llm.url_filter import RULES_SCHEMA, classify_urls
from rosterline.llm.url_model import address_grams, train_url_model
from tests.llm.corpus import random_text, with_conflicting_columns
from tests.support import make_df, rows

EXAMPLES_SCHEMA = "address string, rejected boolean"

# Each case is (URL, expected host, expected path, expected rule).
CASES = [
    (
        "https://WWW.Example.ORG/es/1?a=/b#c",
        "www.example.org",
        "/es/1",
        "example.org/es/",
    ),
    ("http://example.org/en/19", "example.org", "/en/19", "example.org/en/1"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/"),
    ("http://example.org", "example.org", "", None),
    ("http://example.org?to=/es/", "example.org", "", None),
    ("http://example.org:80/es/", "example.org:80", "/es/", None),
    ("http://example.org.example.net/es/", "example.org.example.net", "/es/", None),
    ("x://com/de/://example.org/", "com", "/de/://example.org/", "com/de/"),
    ("://É.example.com/fr/\n2#", "É.example.com", "/fr/\n2", "com/fr/"),
    (f"http://{'a.' * 200_000}com/de/", f"{'a.' * 200_000}com", "/de/", "com/de/"),
    ("example.org/es/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
]


def make_pages_df(spark, records):
    return with_conflicting_columns(make_df(spark, records, "page_id long, url string"))


def address(rng, rejected):
    stem = rng.choice(
        ["win-cash", "cheap-pills", "free-bets"]
        if rejected
        else ["library", "news", "garden"]
    )
    return f"{random_text(rng, 1)}.{stem}.example/{random_text(rng, 1)}"


def test_applies_longest_matching_rule(spark, as_if_large):
    records = [
        *enumerate(url for url, *_ in CASES),
        (0, CASES[0][0]),
        (None, CASES[1][0]),
    ]
    rules = [
        *URL_RULES,
        URL_RULES[0],
        ("allow", "COM", "/de/"),
        (None, "net", "/"),
        ("block", None, "/"),
    ]
    actual = classify_urls(
        make_pages_df(spark, records),
        with_conflicting_columns(make_df(spark, rules, RULES_SCHEMA)),
    ).collect()
    expected = {url: tuple(parts) for url, *parts in CASES}
    assert Counter(row[:4] for row in actual) == Counter(
        (page_id, *expected[url]) for page_id, url in records
    )
    verdict_by_rule = {host + path: verdict for verdict, host, path in URL_RULES}
    for row in actual:
        assert row.verdict == verdict_by_rule.get(
            row.rule, "block" if row.rejection_probability > 0.5 else "allow"
        )


def test_model_trained_on_rules_generalises_to_unmatched_hosts(spark):
    rng = Random(14)
    labelled_tlds = [
        ("good", False),
        ("bad", True),
        ("test", False),
        ("test", True),
    ] * 150
    urls = [
        f"https://{address(rng, rejected).replace('.example/', f'.{tld}/')}"
        for tld, rejected in labelled_tlds
    ]
    rules_df = make_df(
        spark, [("allow", "good", None), ("block", "bad", "/")], RULES_SCHEMA
    )
    unmatched_rows = (
        classify_urls(make_pages_df(spark, enumerate(urls)), rules_df)
        .where("rule IS NULL")
        .collect()
    )
    assert len(unmatched_rows) == 300
    assert (
        sum(
            (row.verdict == "block") == labelled_tlds[row.page_id][1]
            for row in unmatched_rows
        )
        >= 295
    )


def test_model_learns_from_query_strings_and_fragments(spark):
    # These URLs are synthetic test data.
    verdict_by_suffix = {
        "?read=garden-news": "allow",
        "#library": "allow",
        "?win=cheap-pills": "block",
        "#free-bets": "block",
    }
    tlds = {"allow": "good", "block": "bad"}
    urls = [
        f"https://h{i}.{tlds[verdict]}/p{suffix}"
        for i in range(30)
        for suffix, verdict in verdict_by_suffix.items()
    ]
    urls += [
        f"{scheme}site.test/p{suffix}"
        for scheme in ("https://", "")
        for suffix in verdict_by_suffix
    ]
    rules_df = make_df(
        spark, [(verdict, tld, None) for verdict, tld in tlds.items()], RULES_SCHEMA
    )
    unmatched_rows = sorted(
        classify_urls(make_pages_df(spark, enumerate(urls)), rules_df)
        .where("rule IS NULL")
        .collect()
    )
    expected = [
        (*parts, verdict)
        for parts in (("site.test", "/p"), ("", ""))
        for verdict in verdict_by_suffix.values()
    ]
    assert [(row.host, row.path, row.verdict) for row in unmatched_rows] == expected


def test_probabilities_are_calibrated_on_held_out_noisy_labels(spark):
    rng = Random(15)
    true_labels = [rng.random() < 0.3 for _ in range(16_000)]
    noisy_examples = [
        (address(rng, rejected), rejected != (rng.random() < 0.1))
        for rejected in true_labels
    ]
    model = train_url_model(make_df(spark, noisy_examples[:8000], EXAMPLES_SCHEMA))
    probability = model.rejection_probability(model.log_ratio(F.col("address")))
    scored_rows = sorted(
        make_df(spark, noisy_examples[8000:], EXAMPLES_SCHEMA)
        .select(probability, "rejected")
        .collect()
    )
    predicted, observed = np.reshape(scored_rows, (4, -1, 2)).mean(axis=1).T
    assert predicted == pytest.approx(observed, abs=0.06)
    assert observed[-1] - observed[0] > 0.4


def test_model_matches_witten_bell_smoothing_and_sums_to_one_after_pruning(spark):
    rng = Random(16)
    addresses = [address(rng, False) for _ in range(50)]
    examples_df = make_df(
        spark,
        [*((text, False) for text in addresses), (None, True), ("unlabelled", None)],
        EXAMPLES_SCHEMA,
    )

    def get_transitions(text):
        padded = b"\xff\xff" + text.encode() + b"\xfe"
        return [
            ([padded[i - order : i] for order in range(3)], padded[i])
            for i in range(2, len(padded))
        ]

    next_byte_counts = defaultdict(Counter)
    for contexts, byte in (
        transition for text in addresses for transition in get_transitions(text)
    ):
        for context in contexts:
            next_byte_counts[context][byte] += 1

    def log_probability(contexts, byte):
        probability = 1 / 256
        for counts in filter(None, map(next_byte_counts.get, contexts)):
            probability = (counts[byte] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        return math.log(probability)

    ngrams, _ = address_grams(pa.array(["", "pé.news.example/Q"]), 2)
    expected = [
        log_probability(*transition)
        for transition in get_transitions("") + get_transitions("pé.news.example/Q")
    ]
    assert train_url_model(examples_df, order=2).accepted.log_probabilities(
        ngrams
    ) == pytest.approx(expected)

    pruned_model = train_url_model(examples_df, order=2, max_grams=60).accepted
    continuations = (
        [ngram >> 8 << 8 | byte for ngram in ngrams] for byte in range(256)
    )
    assert sum(
        math.e ** pruned_model.log_probabilities(candidates)
        for candidates in continuations
    ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("max_grams", "large"), [(200, False), (1, True)], ids=["broadcast", "shuffled"]
)
def test_scores_are_independent_of_max_grams(spark, request, max_grams, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = Random(17)
    examples = [(address(rng, rejected), rejected) for rejected in (False, True) * 30]
    urls = [f"https://{text}" for text, _ in examples] + [
        f"https://{address(rng, True)}/Q",
        "",
        None,
    ]
    pages_df = make_pages_df(spark, enumerate([*urls, urls[0]]))
    rules_df = make_df(spark, [], RULES_SCHEMA)
    examples_df = make_df(spark, examples, EXAMPLES_SCHEMA)
    models = train_url_model(examples_df), train_url_model(
        examples_df, max_grams=max_grams
    )
    expected, actual = (
        sorted(classify_urls(pages_df, rules_df, model).collect()) for model in models
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert np.array([row[5:] for row in actual]) == pytest.approx(
        np.array([row[5:] for row in expected]), abs=1e-9
    )
    assert len(models[1].accepted.grams) <= max_grams + 1
    with pytest.raises(ValueError, match="with_log_ratio"):
        models[1].log_ratio(F.col("address"))


def test_empty_rules_allow_all_and_empty_pages_return_no_rows(spark):
    rules_df = make_df(spark, URL_RULES, RULES_SCHEMA)
    assert rows(
        classify_urls(make_pages_df(spark, [(1, CASES[0][0])]), rules_df.limit(0)),
        "rule",
        "verdict",
    ) == {(None, "allow"): 1}
    assert classify_urls(make_pages_df(spark, []), rules_df).isEmpty()
