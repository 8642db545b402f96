"""Text column expressions shared by several operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it at every reference."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def fingerprint(text: Column | str) -> Column:
    """Return a 128-bit fingerprint of the text as a struct of two 64-bit hashes."""
    return F.struct(
        F.xxhash64(text).alias("high"), F.xxhash64(F.lit(1), text).alias("low")
    )


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def has_word(text: Column | str) -> Column:
    return F.btrim(text, F.lit(string.whitespace)) != ""


def words_of(text: Column, pattern: str = WORD) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def spaced(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def word_ngrams(
    words: Column, width: int, combine: Callable[..., Column] = spaced
) -> Column:
    """Return all n-grams of ``width`` words, in order. Shorter input yields one n-gram; empty input yields none."""

    def build_ngrams(tokens: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(tokens) - width, F.lit(0)))
        ngrams = F.transform(
            starts,
            lambda start: combine(
                *(F.get(tokens, start + offset) for offset in range(width))
            ),
        )
        return F.when(F.size(tokens) > 0, ngrams).otherwise(F.array())

    return let(words, build_ngrams)
