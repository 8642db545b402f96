"""Banded bit-parallel Levenshtein distance (Myers, 1999; Hyyrö, 2003) as a Spark expression.

Only the 2k + 1 central diagonals can contain a distance of k or less. The deltas between vertically adjacent
cells in that band fit in two bit vectors, which are updated for each column with a few bitwise operations.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterline.llm.expressions import let

MAX_EDITS = 30


def within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return whether two texts differ by at most ``max_edits`` code point insertions, deletions and substitutions.

    The common prefix and suffix are skipped. Most non-matching pairs can be rejected within a few characters of
    their first difference, so those characters are checked before the rest of the text is split.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"a band holds at most {MAX_EDITS} edits")
    precheck_chars = 2 * max_edits + 6

    def check_distance(diagonal: Column) -> Column:
        def is_match(pattern: Column, text: Column) -> Column:
            return (
                _banded_edit_distance(pattern, text, diagonal, max_edits) <= max_edits
            )

        def match_with_precheck(pattern: Column, text: Column) -> Column:
            may_match = is_match(
                F.substring(pattern, 1, precheck_chars + max_edits),
                F.substring(text, 1, precheck_chars),
            )
            return may_match & _with_common_prefix_removed(
                F.reverse(pattern), F.reverse(text), is_match
            )

        return (F.abs(diagonal) <= max_edits) & _with_common_prefix_removed(
            left, right, match_with_precheck
        )

    return let(F.length(left) - F.length(right), check_distance)


def _with_common_prefix_removed(
    left: Column, right: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to both texts after stripping their common prefix, found by binary search."""

    def strip_prefix(pair: Column) -> Column:
        def extend_prefix(prefix_len: Column, bit: Column) -> Column:
            next_len = F.least(
                prefix_len + F.call_function("shiftleft", F.lit(1), bit), pair["size"]
            )
            return F.when(
                F.startswith(pair["one"], F.left(pair["other"], next_len)), next_len
            ).otherwise(prefix_len)

        def get_suffixes(prefix_len: Column) -> Column:
            return F.array(
                F.substr(pair["one"], prefix_len + 1),
                F.substr(pair["other"], prefix_len + 1),
            )

        return F.aggregate(
            F.sequence(F.length(F.bin(pair["size"])) - 1, F.lit(0)),
            F.lit(0),
            extend_prefix,
            get_suffixes,
        )

    text_pair = F.struct(
        left.alias("one"), right.alias("other"), F.length(right).alias("size")
    )
    return let(
        let(text_pair, strip_prefix), lambda suffixes: func(suffixes[0], suffixes[1])
    )


def _banded_edit_distance(
    pattern: Column, text: Column, diagonal: Column, max_edits: int
) -> Column:
    """Return the value on ``diagonal`` in the last column of the edit distance matrix.

    The result is exact up to ``max_edits``; beyond that it is only guaranteed to exceed ``max_edits``.
    Rows correspond to ``pattern`` and columns to ``text``. In column j, bit i represents row j - max_edits + i.
    Virtual rows above the matrix have a vertical delta of -1.
    """
    band_mask = 2 ** (2 * max_edits + 1) - 1
    padding_mask = 2**max_edits - 1

    def bit_or(*values: Column) -> Column:
        return reduce(lambda left, right: left.bitwiseOR(right), values)

    def build_match_masks(pattern_chars: Column) -> Column:
        def build_mask(character: Column, column: Column) -> Column:
            cells = (
                F.get(pattern_chars, column + (bit - max_edits))
                for bit in range(2 * max_edits + 1)
            )
            return bit_or(
                *(
                    F.when(cell == character, 2**bit).otherwise(0)
                    for bit, cell in enumerate(cells)
                )
            )

        return F.transform(_characters(text), build_mask)

    def advance(state: Column, match: Column) -> Column:
        # Hyyrö's notation: vp/vn mark vertical deltas of +1/-1, hp horizontal deltas of +1, d0 diagonal deltas of 0.
        vp, vn = state["up"], state["down"]

        def next_state(d0: Column) -> Column:
            hp = bit_or(vn, F.bitwise_not(bit_or(d0, vp)))
            d0_shifted = F.shiftright(d0, 1)
            return F.struct(
                bit_or(d0.bitwiseAND(vp), F.bitwise_not(bit_or(d0_shifted, hp)))
                .bitwiseAND(band_mask)
                .alias("up"),
                d0_shifted.bitwiseAND(hp).alias("down"),
                (state["distance"] + 1 - F.getbit(d0, diagonal + max_edits)).alias(
                    "distance"
                ),
            )

        return let(
            bit_or((match.bitwiseAND(vp) + vp).bitwiseXOR(vp), match, vn).bitwiseAND(
                band_mask
            ),
            next_state,
        )

    initial_state = F.struct(
        F.lit(band_mask - padding_mask).cast("long").alias("up"),
        F.lit(padding_mask).cast("long").alias("down"),
        F.abs(diagonal).alias("distance"),
    )
    return F.aggregate(
        let(_characters(pattern), build_match_masks), initial_state, advance
    )["distance"]


def _characters(text: Column) -> Column:
    return F.when(text != "", F.split(text, "")).otherwise(F.array())
