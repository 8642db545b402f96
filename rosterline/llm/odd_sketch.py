"""MinHash signatures, LSH bands and odd sketches (Mitzenmacher, Pagh and Pham, 2014) of text shingles.

An odd sketch flips one bit per MinHash value. Values shared by two texts cancel in the XOR of their sketches, so
the remaining bits estimate high similarities more precisely than a MinHash signature of the same size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterline.llm.batches import run_starts, mix64

SAMPLES = 256
SKETCH_BITS = 1024

# Tolerances for a pair exactly at the threshold: the maximum probability that it shares no band, and the number
# of standard deviations by which its sketch distance may exceed the expected value.
_BAND_MISS_RATE = 1e-5
_SKETCH_DEVIATIONS = 5

_SEEDS = np.array(
    [xxhash.xxh3_64_intdigest(b"sample", seed) for seed in range(SAMPLES)], np.uint64
)
_PERMUTATIONS = _SEEDS.astype(np.uint32) | np.uint32(1)
_BLOCK_SHINGLES = 512


@dataclass(frozen=True)
class ShingleSimilarity:
    """Jaccard similarity over word shingles. Two texts match if their similarity is at least ``percent``.

    Texts are UTF-8 bytes, split on ASCII whitespace with A-Z lowercased. A text shorter than the shingle size
    yields a single shingle, and a text with no words yields none.
    """

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 10 <= self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be from 10 to 100 percent"
            )

    @property
    def band_rows(self) -> int:
        """The largest number of rows per LSH band that keeps the false negative rate within ``_BAND_MISS_RATE``."""
        threshold = self.percent / 100
        candidates = range(1, SAMPLES + 1)
        return max(
            rows
            for rows in candidates
            if (1 - threshold**rows) ** (SAMPLES // rows) <= _BAND_MISS_RATE
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(self.words, len(words)))))
        )

    def alike(self, left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )

    def hashes(self, text: bytes) -> np.ndarray:
        """Return the 64-bit hashes of the distinct shingles in ascending order."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.words, len(word_hashes))
        hashes = word_hashes[: len(word_hashes) - width + 1]
        for offset in range(1, width):
            hashes = mix64(hashes) + word_hashes[offset:][: len(hashes)]
        hashes = np.sort(hashes)
        return hashes[run_starts(hashes)]

    def may_be_alike(self, left: Column, right: Column) -> Column:
        """Return whether two odd sketches are close enough for the pair to need an exact comparison."""
        threshold = self.percent / 100
        load = 4 * SAMPLES * (1 - threshold) / SKETCH_BITS
        sampling_variance = threshold * (1 - threshold) / SAMPLES
        collision_variance = (
            SKETCH_BITS * (math.expm1(2 * load) - 2 * load) / (4 * SAMPLES) ** 2
        )
        margin = (
            _SKETCH_DEVIATIONS * math.sqrt(sampling_variance + collision_variance)
            + 2 / SAMPLES
        )
        return estimated_similarity(left, right) >= threshold - margin


def min_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the MinHash signature: the minimum under each of ``SAMPLES`` permutations, XORed with its seed."""
    values = (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    minima = np.full(SAMPLES, 2**32 - 1, np.uint32)
    for start in range(0, len(values), _BLOCK_SHINGLES):
        np.minimum(
            minima,
            (values[start : start + _BLOCK_SHINGLES, None] * _PERMUTATIONS).min(axis=0),
            out=minima,
        )
    return minima ^ _SEEDS


def band_keys(signatures: np.ndarray, band_rows: int) -> np.ndarray:
    """Return one LSH bucket key per band for each signature."""
    bands = mix64(mix64(signatures[:, : SAMPLES // band_rows * band_rows])).reshape(
        len(signatures), -1, band_rows
    )
    return bands.sum(axis=2).view(np.int64)


def odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Return each signature's odd sketch: the parity of the count hashed to each bit, packed into 64-bit integers."""
    bit_indices = (mix64(mix64(signatures)) % np.uint64(SKETCH_BITS)).view(np.int64)
    bit_indices += SKETCH_BITS * np.arange(len(signatures))[:, None]
    parity = (
        np.bincount(
            bit_indices.ravel(), minlength=len(signatures) * SKETCH_BITS
        ).astype(np.uint8)
        & 1
    )
    return np.packbits(parity).view(np.int64).reshape(len(signatures), -1)


def estimated_similarity(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity from the Hamming distance between two sketches; 0 if they are unrelated."""
    distance = sum(
        F.bit_count(left[i].bitwiseXOR(right[i])) for i in range(SKETCH_BITS // 64)
    )
    return F.greatest(
        1 + SKETCH_BITS / (4 * SAMPLES) * F.log(1 - distance * (2 / SKETCH_BITS)),
        F.lit(0.0),
    )
