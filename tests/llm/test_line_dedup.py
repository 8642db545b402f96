"""Tests for bit-parallel edit distance against dynamic programming, and the edit-distance join against brute force."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from rosterline.llm.edit_distance import within_edit_distance
from rosterline.llm.line_dedup import remove_repeated_lines
from rosterline.llm.segment_halving import matched_by_halving
from rosterline.llm.workspace import Workspace
from tests.llm.corpus import (
    make_documents_df,
    make_records_with_edge_cases,
    random_text,
    replace_random_words,
)
from tests.support import make_df, rows

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "n_exact_repeats", "n_near_repeats"]


def add_typos(random, text, edits, alphabet="abé\U0001f600"):
    for _ in range(edits):
        pos = random.choice(
            [0, len(text), random.randint(0, len(text)), random.randint(0, len(text))]
        )
        n_deleted, n_inserted = random.choice([(1, 0), (0, 1), (1, 1)])
        text = (
            text[:pos] + random.choice(alphabet) * n_inserted + text[pos + n_deleted :]
        )
    return text


def is_within_edit_distance(left, right, edits):
    if left == right or not edits or abs(len(left) - len(right)) > edits:
        return left == right
    prefix_len = next(
        (pos for pos, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    return any(
        is_within_edit_distance(
            left[prefix_len + a :], right[prefix_len + b :], edits - 1
        )
        for a, b in ((1, 0), (0, 1), (1, 1))
    )


def brute_force(records, edits=2, min_chars=20):
    """Return the expected rows after line deduplication. Assumes each doc_id has one distinct text."""
    seen_by_length, results = {}, {}
    for doc_id, text in sorted(set(records), key=lambda record: record[0] or 0):
        lines, statuses = text.split("\n") if text else [], []
        for line in lines:
            if doc_id is None or not line.encode().split():
                statuses.append("kept")
                continue
            lengths = (
                range(max(len(line) - edits, min_chars), len(line) + edits + 1)
                if len(line) >= min_chars
                else ()
            )
            has_near_match = any(
                is_within_edit_distance(line, other, edits)
                for length in lengths
                for other in seen_by_length.get(length, ())
            )
            statuses.append(
                "exact"
                if line in seen_by_length.get(len(line), ())
                else "near" if has_near_match else "kept"
            )
            seen_by_length.setdefault(len(line), set()).add(line)
        deduped_text = text and "\n".join(
            line for line, status in zip(lines, statuses) if status == "kept"
        )
        results[doc_id, text] = (
            doc_id,
            deduped_text,
            len(lines),
            statuses.count("exact"),
            statuses.count("near"),
        )
    return Counter(results[record] for record in records)


@pytest.mark.parametrize("edits", [0, 1, 2, 5])
def test_banded_edit_distance_matches_levenshtein(spark, edits):
    random = Random(edits)
    texts = [
        "".join(random.choices("ab", k=random.choice([0, 1, 2, 5, 12, 30, 200])))
        for _ in range(3000)
    ]
    variants = [add_typos(random, text, random.randrange(edits + 4)) for text in texts]
    pairs_df = make_df(spark, zip(texts, variants), "a string, b string")
    actual = rows(
        pairs_df.select(
            within_edit_distance(F.col("a"), F.col("b"), edits),
            F.levenshtein("a", "b") <= edits,
        )
    )
    assert set(actual) == {(True, True), (False, False)}


@pytest.mark.parametrize(
    "edits, min_chars, bucket_lines", [(2, 20, 16), (2, 20, 2), (3, 7, 5)]
)
def test_removes_exactly_the_lines_with_an_earlier_match(
    spark, request, edits, min_chars, bucket_lines
):
    if bucket_lines == 2:
        request.getfixturevalue("as_if_large")
    random = Random(17)
    originals = [
        random_text(random, 40)[:length]
        for length in (*range(5, 24), *range(29, 35), 47, 48, 49, 64, 150)
    ]
    lines = [
        add_typos(random, line, random.randrange(5))
        for line in originals
        for _ in range(8)
    ]
    lines += [
        f"Posted on day {random.randrange(10_000):04} by the made-up editors"
        for _ in range(80)
    ]
    lines += [replace_random_words(random, originals[-1], 1) for _ in range(60)]
    long_line = random_text(random, 10_000)
    lines += [long_line, f"x{long_line}y", f"zz{long_line}z", *["Menu", "", " "] * 20]
    random.shuffle(lines)
    records = make_records_with_edge_cases(
        "\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)
    )
    records += [records[0], (None, records[1][1]), (2**50, records[2][1])]
    result_df = remove_repeated_lines(
        make_documents_df(spark, records), edits, min_chars, bucket_lines
    )
    assert rows(result_df, *RESULT_COLUMNS) == brute_force(records, edits, min_chars)


def match_by_halving(spark, lines, edits):
    """Return the indices of lines matched by segment halving alone, and the number of candidate pairs verified."""
    compared_pairs = []

    def verify_pairs(pairs):
        pairs = rows(pairs.distinct())
        compared_pairs.extend(pairs)
        matched = {
            (index,)
            for index, earlier_index in pairs
            if is_within_edit_distance(lines[index], lines[earlier_index], edits)
        }
        return Workspace(spark).keep(make_df(spark, matched, "place long"))

    lines_df = make_df(spark, enumerate(lines), "place long, line string").withColumn(
        "unsettled", F.lit(True)
    )
    return sorted(
        index
        for (index,) in matched_by_halving(lines_df, edits, verify_pairs).collect()
    ), len(compared_pairs)


@pytest.mark.parametrize("edits", [1, 2])
def test_halving_finds_all_matches_in_templated_lines_with_few_comparisons(
    spark, edits
):
    random = Random(edits)
    fields = [
        "".join(random.choices("01234é\U0001f600", k=random.randint(4, 8)))
        for _ in range(700)
    ]
    lines = [f"Order {field} was sent" for field in fields[:400]]
    lines += [f"{field[:3]} replies in {field[3:]}" for field in fields[400:]]
    lines += [
        add_typos(random, line, random.randint(1, 3))
        for line in random.sample(lines, 100)
    ]
    lines += ["-" * length for length in random.sample(range(4, 200), 60)]
    lines = sorted(set(lines))
    random.shuffle(lines)
    matched_indices, n_comparisons = match_by_halving(spark, lines, edits)
    assert matched_indices == [
        n
        for n, line in enumerate(lines)
        if any(is_within_edit_distance(line, other, edits) for other in lines[:n])
    ]
    assert n_comparisons < 3 * len(lines)


def test_keeps_one_copy_of_line_shared_by_texts_with_same_id(spark):
    result_df = remove_repeated_lines(
        make_documents_df(spark, [(1, "common\nthis"), (1, "common\nthat")])
    )
    assert rows(result_df, "n_exact_repeats", "line") == {(0, "own"): 1, (1, "own"): 1}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).isEmpty()
