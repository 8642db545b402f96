"""Tests for benchmark decontamination against a brute-force comparison of every item with every document."""

import re
from collections import Counter
from math import comb
from random import Random

import pytest
from pyspark.sql.types import StructType

from rosterline.llm.decontamination import flag_contaminated, plan_signature
from rosterline.llm.queries import CONTAMINATION_SQL, benchmark_decontamination
from tests.llm.corpus import (
    make_documents_df,
    make_records_with_edge_cases,
    random_text,
    replace_random_words,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, make_df, rows, write_parquet

FLAG_COLUMNS = ["doc_id", "contaminated", "n_items", "item_id", "containment"]


def shingles(text, width=5):
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    return frozenset(
        zip(*(tokens[offset:] for offset in range(min(width, len(tokens)))))
    )


def brute_force(records, items):
    item_id_by_shingles = {
        shingles(text): item_id
        for item_id, text in sorted(items, key=lambda item: -item[0])
    }
    for doc_id, text in records:
        doc_shingles = frozenset().union(
            *(shingles(text, width) for width in range(1, 6))
        )
        hits = [
            (len(item & doc_shingles) / len(item), -item_id)
            for item, item_id in item_id_by_shingles.items()
            if item
        ]
        hits = [hit for hit in hits if hit[0] >= 0.75]
        yield (
            (doc_id, True, len(hits), -max(hits)[1], max(hits)[0])
            if hits
            else (doc_id, False, 0, None, None)
        )


@pytest.mark.parametrize("large", [False, True], ids=["broadcast", "shuffled"])
def test_flags_full_and_partial_matches_in_documents_of_any_length(
    spark, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    random = Random(1)
    template = random_text(random, 12)
    texts = [random_text(random, size) for size in (3, 5, 6, 9, 14, 30, 60, 400)]
    texts += [f"{template} {random_text(random, size)}" for size in range(1, 13)]
    items = [*enumerate([*texts, texts[4], None, "", "..."]), (5, texts[5])]
    contaminated = [
        f"{random_text(random, size)} {text} {random_text(random, 3)}"
        for text in texts
        for size in (0, 300)
    ]
    contaminated += [
        f"{random_text(random, 40)} {replace_random_words(random, texts[6], changes)}"
        for changes in (1, 2, 3, 3, 4, 8)
    ]
    contaminated += [
        f"{random_text(random, 60_000)}\n{texts[2].upper().replace(' ', ', ')}!",
        " ".join(texts[3:6]),
        texts[0],
    ]
    records = make_records_with_edge_cases(
        [
            *contaminated,
            *(f"{template} {random_text(random, 50)}" for _ in range(10)),
            random_text(random, 500),
        ]
    )
    records += [
        records[8],
        (None, texts[5]),
        (records[8][0], "clean, under the id of a leak"),
    ]

    benchmark_df = with_conflicting_columns(
        make_df(spark, items, "item_id long, text string")
    )
    flagged_df = flag_contaminated(make_documents_df(spark, records), benchmark_df)
    assert rows(flagged_df, *FLAG_COLUMNS) == Counter(brute_force(records, items))
    assert rows(flagged_df, "content") == {("own",): len(records)}


def test_detects_items_shorter_than_a_shingle_in_longer_documents(spark, tmp_path):
    random = Random(2)
    items = ["q1", "r1 r2", "s1 s2 s3", "t1 t2 t3 t4", "u1 u2 u3 u4 u5 u6"]
    contaminated = [
        f"{random_text(random, 200)} {text.upper()}, {random_text(random, 200)}"
        for text in items
    ]
    contaminated += ["q1 x", "x r1 r2", "s1 s2 s3"]
    clean = ["q11 r2 r1 s1 s2 x s3 t1 t2 t3", "u1 u2 u3 u4", "r1", "", None]
    for table_name, id_column, texts in (
        ("benchmark", "item_id", items),
        ("documents", "doc_id", contaminated + clean),
    ):
        write_parquet(
            tmp_path / f"{table_name}.parquet",
            enumerate(texts),
            StructType.fromDDL(f"{id_column} long, text string"),
        )
    flagged_df = benchmark_decontamination(spark, str(tmp_path))
    expected = [
        (doc_id, True, 1, doc_id % len(items), 1.0)
        for doc_id in range(len(contaminated))
    ]
    assert rows(flagged_df.where("contaminated")) == Counter(expected)
    assert_matches_sql(flagged_df, CONTAMINATION_SQL, str(tmp_path))


def test_empty_tables_flag_nothing(spark):
    benchmark_df = make_df(spark, [(1, "a b c")], "item_id long, text string")
    corpus_df = make_documents_df(spark, [(1, "a b c")])
    assert flag_contaminated(corpus_df.limit(0), benchmark_df).isEmpty()
    assert rows(flag_contaminated(corpus_df, benchmark_df.limit(0)), *FLAG_COLUMNS) == {
        (1, False, 0, None, None): 1
    }


@pytest.mark.parametrize("shared", [1, 2, 8, 32, 256])
def test_signature_size_meets_target_miss_rate(shared):
    sample_rate, min_hits = plan_signature(shared, 1e-6)
    assert (
        sum(
            comb(shared, hits)
            * sample_rate**hits
            * (1 - sample_rate) ** (shared - hits)
            for hits in range(min_hits)
        )
        <= 1e-6
    )
    assert shared < 32 or sample_rate < 0.7
