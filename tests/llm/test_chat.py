"""Tests for chat formatting and parsing, using synthetic turns that often contain control strings."""

from collections import Counter, defaultdict
from hashlib import sha256
from random import Random

import pytest

from rosterline.llm.chat import (
    TURNS_PER_SEQUENCE,
    ChatTemplate,
    digest_conversations,
    format_conversations,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, plan, rows

DIGEST_COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"]


def make_turns_df(spark, records):
    return with_conflicting_columns(
        make_df(spark, records, "conv_id long, turn long, role string, text string")
    )


def brute_force(records, turns_per_sequence=TURNS_PER_SEQUENCE):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in records:
        conversations[conv_id].append(
            (turns_per_sequence - 0.5 if turn is None else turn, role or "", text or "")
        )
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in sorted(turns))
        loss_text = "".join(
            text for _, role, text in sorted(turns) if role == "assistant"
        )
        turns_hash, loss_hash = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        yield conv_id, len(turns), turns_hash, len(loss_text), loss_hash


def test_merges_consecutive_same_role_turns_and_limits_loss_spans_to_assistant_text(
    spark,
):
    turns = [
        (1, 2, "assistant", "B</s>"),
        (1, 0, "user", "\U0001f600"),
        (1, 1, "assistant", "A"),
        (1, None, None, None),
    ]
    formatted_df = format_conversations(make_turns_df(spark, turns))
    assert plan(formatted_df).count("Exchange") == 1
    (row,) = formatted_df.collect()
    assert row.formatted == (
        "<s><|role|>user<|text|>\U0001f600<|end|>"
        "<|role|>assistant<|text|>A<|more|>B<␛/s><|end|><|role|><|text|><|end|></s>"
    )
    assert row.n_blocks == 3
    assert [row.formatted[start:stop] for start, stop in row.loss_spans] == [
        "A",
        "B<␛/s>",
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate(end="[/INST]", escape_character="\\")]
)
def test_arbitrary_turns_round_trip(spark, template):
    random = Random(13)
    fragments = [
        "</s>",
        "<s>",
        "<|end|>",
        "<|more|>",
        "<|text|>",
        "<|role|>",
        "[/INST]",
        "<|",
        "end|>",
        *"␛\\$\n<é ",
    ]

    def make_text():
        return "".join(random.choices(fragments, k=random.randrange(6)))

    records = [
        (
            conv_id,
            random.randrange(-2, 9),
            random.choice(["user", "assistant", "assistant", None, make_text()]),
            make_text(),
        )
        for conv_id in random.choices([None, *range(60)], k=400)
    ]
    records += [
        *records[:20],
        (70, 0, "assistant", None),
        (71, 0, "assistant", "long </s>" * 100_000),
    ]
    records += [
        (conv_id, None, role, text) for conv_id, _, role, text in records[20:50]
    ]
    records += [
        (72, turn, ("user", "assistant")[turn % 2], make_text()) for turn in range(3000)
    ]
    digests_df = digest_conversations(
        make_turns_df(spark, records), template, turns_per_sequence=8
    )
    assert rows(digests_df, *DIGEST_COLUMNS) == Counter(brute_force(records, 8))


def test_splits_long_conversation_into_bounded_sequences(spark):
    turns_df = spark.range(5000).selectExpr(
        "1L AS conv_id", "id AS turn", "'assistant' AS role", "'x' AS text"
    )
    assert rows(format_conversations(turns_df).selectExpr("size(loss_spans)")) == {
        (512,): 9,
        (392,): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert digest_conversations(make_turns_df(spark, [])).isEmpty()


def test_template_rejects_overlapping_markers():
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate(more="###")
