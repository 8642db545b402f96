"""Language-independent numeric features for each line in a batch of documents."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rosterline.llm.batches import flatten_text_bytes, run_starts, split_words

# Each character set yields one feature, based on its fraction of the line.
_CHARACTER_SETS = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "|",
    "#*$%&<>=_~^+\\{}[]",
    "/@",
)

# Smoothing term added to each line's byte length, so one capital in a very short line does not inflate the ratio.
_PLAIN_BYTES = 30

N_FEATURES = len(_CHARACTER_SETS) + 8


@dataclass(frozen=True)
class LineFeatures:
    """Features of the non-blank lines, in input order.

    Attributes:
        owners: the index of the document each line belongs to.
        lengths: the length of each line in characters.
        features: one row of ``N_FEATURES`` values per line, each roughly between 0 and 1.
    """

    owners: np.ndarray
    lengths: np.ndarray
    features: np.ndarray

    def with_neighbours(self) -> np.ndarray:
        """Concatenate each line's features with the previous and next line's, reusing its own at document edges."""
        indices = np.arange(len(self.owners))
        is_first = run_starts(self.owners)
        prev_indices = indices - ~is_first
        next_indices = indices + ~np.roll(is_first, -1)
        return np.hstack(
            [self.features, self.features[prev_indices], self.features[next_indices]]
        )


def extract_line_features(texts: pa.Array) -> LineFeatures:
    doc_lines = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(pc.list_flatten(doc_lines))
    non_blank = pc.greater(pc.binary_length(lines), 0)
    lines = lines.filter(non_blank)
    doc_indices = pc.list_parent_indices(doc_lines).filter(non_blank).to_numpy()
    features = np.column_stack(
        [*_character_features(lines), *_word_features(lines)]
    ).astype(np.float32)
    return LineFeatures(doc_indices, pc.utf8_length(lines).to_numpy(), features)


def _character_features(lines: pa.Array) -> list[np.ndarray]:
    data, sizes = flatten_text_bytes(lines)
    starts = np.cumsum(sizes) - sizes

    def char_mask(characters: str, values: np.ndarray) -> np.ndarray:
        table = bytes(byte in characters.encode() for byte in range(256))
        return np.frombuffer(values.tobytes().translate(table), np.uint8)

    counts = (
        np.add.reduceat(char_mask(characters, data), starts, dtype=np.int32)
        for characters in _CHARACTER_SETS
    )
    starts_lowercase = char_mask(string.ascii_lowercase, data[starts])
    ends_sentence = char_mask(".!?\"'", data[starts + sizes - 1])
    return [
        *(np.sqrt(count / (sizes + _PLAIN_BYTES)) for count in counts),
        starts_lowercase,
        ends_sentence,
    ]


def _word_features(lines: pa.Array) -> list[np.ndarray]:
    words, line_indices = split_words(lines)
    lengths = pc.utf8_length(words).to_numpy()
    keys = line_indices << 32 | words.dictionary_encode().indices.to_numpy()
    counts = np.bincount(line_indices, minlength=len(lines))

    def mean(values: np.ndarray) -> np.ndarray:
        return np.bincount(line_indices, values, len(lines)) / counts

    adjacent_dups = mean(~run_starts(keys))
    dups = mean(~run_starts(np.sort(keys)))
    return [
        np.log(counts) / 8,
        mean(np.log(lengths)) / 3,
        mean(lengths <= 3),
        mean(lengths > 20),
        adjacent_dups,
        dups,
    ]
