"""Normalization and fuzzy matching for comparing names and labels. Stored values are never modified."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each accented lowercase Latin, Greek and Cyrillic letter to its base letter.
_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, [*range(0x00C0, 0x0500), *range(0x1E00, 0x1F00)])
    if letter.islower() and unicodedata.normalize("NFD", letter) != letter
}

# Maximum number of mask positions per word. Longer words get wider masks.
_MAX_MASKS_PER_WORD = 12


def normalize_text(text: Column | str) -> Column:
    """Lowercase and trim the text, and strip both precomposed and combining accents."""
    without_marks = F.regexp_replace(F.lower(F.trim(text)), r"\p{Mn}", "")
    return F.translate(
        without_marks, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )


def label_id(label: Column | str) -> Column:
    """Hash a label, ignoring case and surrounding spaces. Null labels also get a non-null hash."""
    return F.xxhash64(F.lower(F.trim(label)))


def canonical_name(name: Column | str) -> Column:
    """Normalize a personal name, drop quoted nicknames and sort its words. Return null if no words remain."""
    cleaned = F.regexp_replace(normalize_text(name), '"[^"]*"|[\'’]', "")
    words = F.regexp_extract_all(cleaned, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.nullif(F.array_join(F.sort_array(words), " "), F.lit(""))


def typo_blocking_keys(name: Column) -> Column:
    """Generate blocking keys for a canonical name by masking part of one word at a time.

    Each element holds the masked substring (``hole``) and a hash of the rest of the name (``key``). Two names differ
    by at most one typo if and only if they share a key whose masked substrings satisfy :func:`within_one_typo`.
    A bounded number of masks covers each word in full, so the cost is linear in word length.
    """

    def add_word_hash(acc: Column, word: Column) -> Column:
        return acc + F.xxhash64(word).cast("decimal(38)")

    def build_keys_for_word(name_hash: Column, word: Column) -> Column:
        length = F.length(word)
        other_words_hash = name_hash - add_word_hash(F.lit(0), word)

        def build_keys_for_length(base_len: Column) -> Column:
            num_masks = F.least(base_len, F.lit(_MAX_MASKS_PER_WORD))

            def build_key(mask_index: Column) -> Column:
                prefix_len, end = (
                    F.floor(base_len * i / num_masks).cast("int")
                    for i in (mask_index - 1, mask_index)
                )
                # Extend the mask by one character to cover a transposition across its boundary.
                suffix_len = F.greatest(base_len - end - 1, F.lit(0))
                key = F.xxhash64(
                    other_words_hash,
                    base_len,
                    prefix_len,
                    F.left(word, prefix_len),
                    F.right(word, suffix_len),
                )
                return F.struct(
                    key.alias("key"),
                    F.substring(
                        word, prefix_len + 1, length - prefix_len - suffix_len
                    ).alias("hole"),
                )

            return F.transform(F.sequence(F.lit(1), num_masks), build_key)

        # A word with an extra character must be masked at the same positions as the shorter word.
        return F.flatten(
            F.transform(
                F.sequence(F.greatest(length - 1, F.lit(1)), length),
                build_keys_for_length,
            )
        )

    words = F.split(name, " ")
    return F.aggregate(
        words,
        F.lit(0).cast("decimal(38)"),
        add_word_hash,
        lambda name_hash: F.flatten(
            F.transform(
                F.array_distinct(words),
                lambda word: build_keys_for_word(name_hash, word),
            )
        ),
    )


def within_one_typo(left: Column, right: Column) -> Column:
    """Check whether two strings differ by at most one insertion, deletion, substitution or adjacent transposition."""
    char_pairs = F.arrays_zip(
        F.split(left, "").alias("one"), F.split(right, "").alias("other")
    )
    indexed_pairs = F.transform(
        char_pairs, lambda pair, index: pair.withField("place", index)
    )

    def is_transposition(mismatches: Column) -> Column:
        first = F.get(mismatches, 0)
        second = F.get(mismatches, 1)
        chars_swapped = (first["one"] == second["other"]) & (
            first["other"] == second["one"]
        )
        return (
            (F.size(mismatches) == 2)
            & (first["place"] + 1 == second["place"])
            & chars_swapped
        )

    transposed = F.exists(
        F.array(
            F.filter(indexed_pairs, lambda pair: ~pair["one"].eqNullSafe(pair["other"]))
        ),
        is_transposition,
    )
    return (F.levenshtein(left, right, 1) >= 0) | (
        (F.length(left) == F.length(right)) & transposed
    )
