"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007) on one task's partition of the text."""

from __future__ import annotations

import numpy as np

from rosterline.llm.batches import eight_byte_grams, run_starts

# Two bucket pointers and a position fit in one 64-bit sort key.
_BITS = 21
MAX_BYTES = 2**_BITS - 1

_GRAM_BYTES = 5
_SLAB_SUFFIXES = 2**15


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix start positions, sorted by at least the first ``depth`` bytes of each suffix.

    Suffixes are first bucketed by their leading q-gram, and each points to the first slot of its bucket. A bucket
    whose suffixes share an ``offset``-byte prefix is sorted by the pointers of the suffixes that start ``offset``
    bytes later. Buckets are refined in batches and their pointers updated in place, so later batches and deeper
    levels reuse earlier results. The text is treated as zero-padded at the end.
    """
    size = len(data)
    if size > MAX_BYTES:
        raise ValueError(f"at most {MAX_BYTES} bytes are sorted at a time, not {size}")
    suffix_array = np.empty(size, np.int64)
    pointers = np.zeros(size + depth, np.int64)

    def sort_into_buckets(slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sort suffixes into ``slots``, update their bucket pointers, and return the slots of non-singleton buckets."""
        keys.sort()
        suffixes = keys & MAX_BYTES
        is_bucket_start = run_starts(keys >> _BITS)
        suffix_array[slots] = suffixes
        pointers[suffixes] = np.maximum.accumulate(slots * is_bucket_start) + 1
        return slots[~(is_bucket_start & np.append(is_bucket_start[1:], True))]

    def refine_buckets(slots: np.ndarray, offset: int) -> None:
        if offset >= depth or not len(slots):
            return
        bucket_starts = (
            pointers[suffix_array[slots[_SLAB_SUFFIXES::_SLAB_SUFFIXES]]] - 1
        )
        unsorted = []
        for batch_slots in np.split(slots, np.searchsorted(slots, bucket_starts)):
            suffixes = suffix_array[batch_slots]
            keys = (
                pointers[suffixes] << _BITS | pointers[offset:][suffixes]
            ) << _BITS | suffixes
            unsorted.append(sort_into_buckets(batch_slots, keys))
        refine_buckets(np.concatenate(unsorted), 2 * offset)

    positions = np.arange(size)
    grams = (eight_byte_grams(data) >> np.uint64(64 - 8 * _GRAM_BYTES)).view(np.int64)
    refine_buckets(
        sort_into_buckets(positions, grams << _BITS | positions), _GRAM_BYTES
    )
    return suffix_array


def flag_repeated_windows(
    data: np.ndarray, is_eligible: np.ndarray, doc_ids: np.ndarray, width: int
) -> np.ndarray:
    """Flag eligible positions whose ``width``-byte window also starts at an eligible position with a smaller doc id."""
    suffix_array = build_suffix_array(data, width)
    suffix_array = suffix_array[is_eligible[suffix_array]]
    grams = eight_byte_grams(data)
    is_run_start = np.zeros(len(suffix_array), bool)
    for offset in (*range(0, width - 8, 8), width - 8):
        is_run_start |= run_starts(grams[offset:][suffix_array])
    ids = doc_ids[suffix_array]
    repeated = np.zeros(len(data), bool)
    repeated[suffix_array] = (
        ids
        > np.minimum.reduceat(ids, np.flatnonzero(is_run_start))[
            np.cumsum(is_run_start) - 1
        ]
    )
    return repeated
