"""Tests for resolving former, differently formatted and misspelt names."""

from collections import Counter
from itertools import product
from random import Random

from pyspark.sql import functions as F

from rosterline.analytics.name_search import find_by_name
from rosterline.functions.text import within_one_typo, typo_blocking_keys
from rosterline.operators.history import history_of_log
from rosterline.queries.lookups import requested_name_resolution
from rosterline.queries.model_sql import MODEL_CTES
from tests.support import assert_matches_sql, make_event, make_df, rows


def test_find_by_name_uses_best_match_type_and_leaves_ambiguous_names_unresolved(spark):
    long_word = "x" * 200_000
    log = [
        make_event(1, "2024-01-01", "Ada Oakhollow"),
        make_event(1, "2024-02-01", "Ada Brégère"),
        make_event(2, "2024-01-01", "Cy Marrow"),
        make_event(2, "2024-02-01", "Dee Larkspur"),
        make_event(3, "2024-01-01", "Dee Larkspur"),
        make_event(4, "2024-01-01", "Cy Marrow"),
        make_event(4, "2024-02-01", operation="delete"),
        make_event(5, "2024-01-01", ""),
        make_event(6, "2024-01-01"),
        make_event(7, "2024-01-01", f"{long_word} Quill"),
        make_event(8, "2024-01-01", "Dan Wu"),
    ]
    expected = [
        ("Cy Marrow", 2, "current", 4, False),
        ("Dee Larkspur", 1, "current", None, True),
        ("Ada Oakhollow", 1, "former", 1, False),
        (" BREGERE, ada", 1, "same_words", 1, False),
        ("Ada Oakholow", 1, "misspelt", 1, False),
        ("Dee Larkpsur", 1, "misspelt", None, True),
        ("Zda Oakhollow", 1, "misspelt", 1, False),
        (f"{long_word} Quil", 1, "misspelt", 7, False),
        (f"{long_word}y Quill", 1, "misspelt", 7, False),
        (f"{long_word}yz Quill", 1, None, None, False),
        ("Ana Wu", 1, None, None, False),
        ("Dna Wu", 1, "misspelt", 8, False),
        ("Nobody Known", 1, None, None, False),
        (" ", 1, None, None, False),
    ]
    requests = [
        (name,) for name, request_count, *_ in expected for _ in range(request_count)
    ]
    matches_df = find_by_name(
        history_of_log(make_df(spark, log)),
        make_df(spark, [*requests, (None,)], "full_name string"),
    )
    assert rows(matches_df) == Counter(expected)


def test_blocking_keys_find_exactly_the_pairs_within_one_edit_at_any_length(spark):
    def generate_edits(word):
        splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        edits = {
            head + letter + tail[skip:]
            for head, tail in splits
            for letter in ("", *"abc")
            for skip in (0, 1)
        }
        return (edits | {head + tail[:2][::-1] + tail[2:] for head, tail in splits}) - {
            ""
        }

    short_words = {
        "".join(letters)
        for length in range(1, 5)
        for letters in product("abc", repeat=length)
    }
    words = short_words | generate_edits("".join(Random(1).choices("abc", k=40)))
    keys_df = make_df(spark, zip(words), "word string").select(
        "word", F.inline(typo_blocking_keys(F.col("word")))
    )
    pairs_df = keys_df.join(keys_df.toDF("other", "key", "other_hole"), "key")
    matches_df = (
        pairs_df.where(within_one_typo(F.col("hole"), F.col("other_hole")))
        .select("word", "other")
        .distinct()
    )
    assert set(rows(matches_df)) == {
        (word, other) for word in words for other in generate_edits(word) & words
    }


def test_current_name_matches_equal_exact_lookup(spark, odd_dir):
    exact_sql = f"""WITH {MODEL_CTES} SELECT full_name, count(*) > 1 AS ambiguous FROM current_state
                WHERE full_name IN (SELECT full_name FROM lookup_requests) GROUP BY full_name"""
    matches_df = requested_name_resolution(spark, odd_dir).where("match = 'current'")
    assert_matches_sql(matches_df.select("full_name", "ambiguous"), exact_sql, odd_dir)
