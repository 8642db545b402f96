"""Tests for suffix sorting, and for repeated-span removal against a brute-force index of all byte windows."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rosterline.llm import suffix_array
from rosterline.llm.repeated_spans import SORT_BATCH_BYTES, remove_repeated_spans
from tests.llm.corpus import (
    make_documents_df,
    make_records_with_edge_cases,
    random_text,
    replace_random_words,
)


def brute_force(records, width=50):
    """Yield the expected doc_id, removed spans, kept bytes and kept text for each record."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in records]
    first_doc_by_window = {}
    for doc_id, data in sorted(record for record in encoded if record[0] is not None):
        for start in range(len(data) - width + 1):
            first_doc_by_window.setdefault(data[start : start + width], doc_id)
    for doc_id, data in encoded:
        mask = bytearray(b"k" * len(data))
        for start in range(len(data) - width + 1):
            if (
                doc_id is not None
                and first_doc_by_window[data[start : start + width]] < doc_id
            ):
                mask[start : start + width] = b"r" * width
        kept_segments = [
            data[run.start() : run.end()] for run in re.finditer(b"k+", mask)
        ]
        removed_spans = tuple(run.span() for run in re.finditer(b"r+", mask))
        yield doc_id, removed_spans, b"".join(kept_segments), "".join(
            segment.decode(errors="ignore") for segment in kept_segments
        )


def collect_results(result_df):
    return Counter(
        (
            row.doc_id,
            tuple(map(tuple, row.removed_spans)),
            bytes(row.kept_bytes),
            row.kept_text,
        )
        for row in result_df.collect()
    )


_TEXTS = st.lists(
    st.sampled_from([b"a", b"b", b"\xff", b"abab", b"a" * 9]), min_size=1
).map(b"".join)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(_TEXTS, st.integers(1, 99))
def test_sorts_suffixes_to_requested_depth(text, depth):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_array, "_SLAB_SUFFIXES", 4)
        order = suffix_array.build_suffix_array(np.frombuffer(text, np.uint8), depth)
    prefixes = [text[start : start + depth] for start in order]
    assert sorted(order) == list(range(len(text)))
    assert prefixes == sorted(prefixes)


@pytest.mark.parametrize(
    "width, sort_bytes", [(50, SORT_BATCH_BYTES), (50, 500), (9, 3000)]
)
def test_removes_exactly_the_repeated_bytes_regardless_of_anchor_salting(
    spark, request, width, sort_bytes
):
    if sort_bytes == 500:
        request.getfixturevalue("as_if_large")
    random = Random(2)
    passage = random_text(random, 40)
    long_text = random_text(random, 20_000)
    texts = [
        f"{random_text(random, 5)}{passage[: random.randrange(30, 200)]}{random_text(random, 5)}"
        for _ in range(60)
    ]
    texts += [
        long_text,
        replace_random_words(random, long_text, 50),
        passage,
        passage,
        passage[:45],
        passage[:45],
    ]
    texts += [
        "a" * 49,
        "a" * 50,
        "a" * 5000,
        "ab" * 900,
        "ba" * 700,
        "\x00" * 70,
        "x\x00" + "\x00" * 60,
    ]
    texts += [
        f"{boundary_char}{'漢' * 20}{boundary_char}"
        for boundary_char in ("é", "è", "ũ", "\U0001f600", "\U0001f601")
    ]
    records = make_records_with_edge_cases([*texts, random_text(random, 20) * 3])
    records += [
        records[0],
        records[62],
        (None, passage),
        (records[1][0], f"another text of this id {passage}"),
    ]
    result_df = remove_repeated_spans(
        make_documents_df(spark, records), width, sort_bytes
    )
    assert collect_results(result_df) == Counter(brute_force(records, width))


def test_empty_or_duplicate_free_input_is_unchanged(spark):
    records = [(1, random_text(Random(3), 50)), (2, None)]
    assert collect_results(
        remove_repeated_spans(make_documents_df(spark, records))
    ) == Counter(brute_force(records))
    assert remove_repeated_spans(make_documents_df(spark, [])).isEmpty()
