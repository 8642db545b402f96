"""Encode and decode documents with a byte-level BPE vocabulary. Neither operation requires a shuffle.

Token ids are stored in the format training jobs read: little-endian unsigned 32-bit integers packed in a binary column.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterline.llm.batches import (
    flatten_text_bytes,
    configure_arrow_batch_size,
    split_batches,
)
from rosterline.llm.expressions import or_empty
from rosterline.llm.speculative_bpe import SpeculativeBpe

# Byte-level pre-tokenization pattern: splits text into words that are encoded independently.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Bytes that map to themselves in vocabulary files. All other bytes map to U+0100 and up, in order.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_WORDS = regex.compile(WORD_PATTERN)
_BEYOND_LATIN = re.compile(r"[^\x00-\u036f]")

# Approximate memory limit of each task's word cache, and the overhead per cache entry.
_CACHE_BYTES = 2**26
_ENTRY_BYTES = 160


class ByteBpeTokenizer:
    """Byte-level BPE tokenizer that loads a ``tokenizers`` JSON file and matches that library's ids and decoded text.

    Added tokens are matched wherever they occur in the text. No other tokens are inserted, and truncation and
    padding are not applied. Files that require other features, such as a normalizer, are rejected.

    Args:
        path: path to the tokenizer file. It does not need to be accessible from executors.
    """

    def __init__(self, path: str | Path) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        byte_map = {0x100 + i: byte for i, byte in enumerate(non_printable)}
        vocab = config["model"]["vocab"]
        merges = config["model"]["merges"]
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        tokens = [b""] * (max(chain(vocab.values(), self._added.values())) + 1)
        for token, token_id in (vocab | self._added).items():
            tokens[token_id] = (
                token.encode()
                if token in self._added
                else token.translate(byte_map).encode("latin-1")
            )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        self.bpe = SpeculativeBpe(
            tokens, [(vocab[left], vocab[right]) for left, right in pairs]
        )
        self._tokens = pa.array([*tokens, b""], pa.binary())
        longest_first = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._added_pattern = re.compile(f"({longest_first or '(?!)'})")

    def split(self, text: str) -> list[str]:
        """Pre-tokenize text into words and added tokens."""
        words = []
        for i, part in enumerate(self._added_pattern.split(text)):
            words += [part] if i % 2 else _split_words(part)
        return words

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        encoded = dict(zip(words, self.bpe.encode([word.encode() for word in words])))
        return encoded | {
            word: id_.to_bytes(4, "little")
            for word, id_ in self._added.items()
            if word in encoded
        }

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode packed token ids to text. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        data, sizes = flatten_text_bytes(packed_ids)
        if (sizes % 4).any():
            raise ValueError("token ids must take four bytes each")
        tokens = self._tokens.take(np.minimum(data.view("<u4"), len(self._tokens) - 1))
        joined = pc.binary_join(
            pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes // 4)), tokens), b""
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def encode_documents(
    documents: DataFrame, tokenizer: ByteBpeTokenizer, round_trip: bool = False
) -> DataFrame:
    """Tokenize each input row, returning ``doc_id``, ``token_ids`` and ``n_tokens``. Null text produces no tokens.

    Args:
        round_trip: also decode the ids into a ``decoded`` column in the same pass.
    """
    configure_arrow_batch_size(documents.sparkSession)
    texts = documents.select(
        F.col("doc_id").cast("long"), or_empty("text").alias("text")
    )
    schema = "doc_id long, token_ids binary" + ", decoded string" * round_trip
    encoded = texts.mapInArrow(
        partial(_encode, tokenizer=tokenizer, round_trip=round_trip), schema
    )
    return encoded.withColumn("n_tokens", F.expr("length(token_ids) DIV 4"))


def decode_documents(encoded: DataFrame, tokenizer: ByteBpeTokenizer) -> DataFrame:
    """Decode each row's ``token_ids``, returning ``doc_id`` and ``text``. Null token ids decode to an empty string."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "token_ids"):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": tokenizer.decode(batch["token_ids"]),
                }
            )

    configure_arrow_batch_size(encoded.sparkSession)
    ids = encoded.select(
        F.col("doc_id").cast("long"),
        F.coalesce("token_ids", F.lit(b"")).alias("token_ids"),
    )
    return ids.mapInArrow(decode_batches, "doc_id long, text string")


def _encode(
    batches: Iterator[pa.RecordBatch], tokenizer: ByteBpeTokenizer, round_trip: bool
) -> Iterator[pa.RecordBatch]:
    cache, cache_bytes = {}, 0
    for batch in split_batches(batches):
        if cache_bytes > _CACHE_BYTES:
            cache, cache_bytes = {}, 0
        word_lists = [tokenizer.split(text) for text in batch["text"].to_pylist()]
        new_entries = tokenizer.encode_words(
            list(set(chain.from_iterable(word_lists)).difference(cache))
        )
        cache |= new_entries
        cache_bytes += _ENTRY_BYTES * len(new_entries) + sum(
            map(len, chain(new_entries, new_entries.values()))
        )
        packed_ids = pa.array(
            [b"".join(map(cache.__getitem__, words)) for words in word_lists],
            pa.binary(),
        )
        decoded = {"decoded": tokenizer.decode(packed_ids)} if round_trip else {}
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "token_ids": packed_ids, **decoded}
        )


def _split_words(text: str) -> list[str]:
    # Regex engines disagree on whether newly assigned Unicode characters are letters, so defer to ``tokenizers``.
    if any(
        unicodedata.category(character) == "Cn"
        for character in set(_BEYOND_LATIN.findall(text))
    ):
        pre_tokenizer = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(WORD_PATTERN), "isolated"
        )
        return [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
    return _WORDS.findall(text)


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE vocabularies are supported")
