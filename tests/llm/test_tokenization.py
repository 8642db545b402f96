"""Tests for speculative BPE encoding against a naive BPE implementation and the tokenizers library."""

import os
from collections import Counter
from itertools import product
from pathlib import Path
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from rosterline.llm.speculative_bpe import SpeculativeBpe
from rosterline.llm.tokenization import (
    ByteBpeTokenizer,
    decode_documents,
    encode_documents,
)
from tests.llm.corpus import (
    make_documents_df,
    make_records_with_edge_cases,
    random_text,
)
from tests.support import make_df, rows


@pytest.fixture(scope="module")
def path():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer(path):
    return ByteBpeTokenizer(path)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(str(path))


def packed(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("seed", range(12))
def test_speculative_bpe_matches_naive_bpe_for_random_merges(seed):
    random = Random(seed)
    tokens = [bytes([byte]) for byte in range(256)]
    merges = []
    mergeable_ids = list(b"ab")
    while len(merges) < 14:
        left, right = random.choices(mergeable_ids, k=2)
        if (
            tokens[left] + tokens[right] not in tokens
            and len(tokens[left] + tokens[right]) <= 5
        ):
            mergeable_ids.append(len(tokens))
            tokens.append(tokens[left] + tokens[right])
            merges.append((left, right))

    def encode_naive(word):
        ids = list(word)
        for rank, pair in enumerate(merges):
            for pos in range(len(ids)):
                if tuple(ids[pos : pos + 2]) == pair:
                    ids[pos : pos + 2] = [256 + rank]
        return ids

    bpe = SpeculativeBpe(tokens, merges)
    words = [
        bytes(letters)
        for length in range(1, 9)
        for letters in product(b"ab", repeat=length)
    ]
    assert bpe.encode(words) == [packed(encode_naive(word)) for word in words]
    pairs = list(
        product(
            [
                token_id
                for token_id in mergeable_ids
                if encode_naive(tokens[token_id]) == [token_id]
            ],
            repeat=2,
        )
    )
    expected = [
        encode_naive(tokens[left] + tokens[right]) == [left, right]
        for left, right in pairs
    ]
    assert bpe.compatible(*np.array(pairs).T).tolist() == expected


def test_falls_back_to_merging_only_for_mispredicted_words(tokenizer, monkeypatch):
    bpe = tokenizer.bpe
    words = sorted({word.encode() for word in random_text(Random(10), 500).split()})
    proposed_ids, word_indices = bpe.propose(words)
    mispredicted_words = [
        word
        for index, word in enumerate(words)
        if proposed_ids[word_indices == index].tolist() != bpe.merge(word)
    ]
    merged_words = []
    monkeypatch.setattr(
        SpeculativeBpe, "merge", lambda _, word: merged_words.append(word) or []
    )
    bpe.encode(words)
    assert merged_words == mispredicted_words
    assert 0 < len(mispredicted_words) < len(words)


def test_token_ids_match_tokenizers_library_and_round_trip(spark, tokenizer, library):
    random = Random(11)
    fragments = [
        *" \n\t\r\x1c\x85\xa0\u3000",
        "  ",
        "'s",
        "'LL",
        "a",
        "é",
        "7",
        "²",
        "!",
        "<|endoftext|>",
        "<|end",
        "漢",
    ]
    characters = [chr(code) for code in range(0x32000) if not 0xD800 <= code < 0xE000]
    texts = ["".join(random.choices(fragments, k=40)) for _ in range(200)]
    texts += [
        "".join(f"a{character}'s 1" for character in random.sample(characters, 3))
        for _ in range(1000)
    ]
    records = make_records_with_edge_cases(
        [*texts, random_text(random, 200_000), "ab" * 50_000, "=" * 5000, " " * 3000]
    )
    records += [records[0], (None, "no id")]
    expected_ids = [
        library.encode(text or "", add_special_tokens=False).ids for _, text in records
    ]
    encoded_df = encode_documents(
        make_documents_df(spark, records).coalesce(2), tokenizer, round_trip=True
    )
    assert rows(encoded_df, "doc_id", "n_tokens", "token_ids", "decoded") == Counter(
        (doc_id, len(ids), packed(ids), text or "")
        for (doc_id, text), ids in zip(records, expected_ids)
    )


def test_decoding_arbitrary_ids_matches_tokenizers_library(spark, tokenizer, library):
    random = Random(12)
    id_sequences = [
        [],
        [50256, 60_000, 5],
        *([random.randrange(300) for _ in range(20)] for _ in range(200)),
    ]
    encoded_df = make_df(
        spark,
        [*enumerate(map(packed, id_sequences)), (-1, None)],
        "doc_id long, token_ids binary",
    )
    expected_texts = [
        library.decode(ids, skip_special_tokens=False) for ids in id_sequences
    ]
    assert rows(decode_documents(encoded_df.coalesce(1), tokenizer)) == Counter(
        [*enumerate(expected_texts), (-1, "")]
    )


def test_encodes_empty_input_and_null_text(spark, tokenizer):
    assert encode_documents(make_documents_df(spark, []), tokenizer).isEmpty()
    assert rows(
        encode_documents(
            make_documents_df(spark, [(1, None)]), tokenizer, round_trip=True
        )
    ) == {(1, b"", "", 0): 1}


def test_rejects_non_byte_level_vocabulary(path):
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpeTokenizer(path.with_name("word_bpe_49k.json"))
