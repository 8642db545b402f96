"""Format chat turns as training sequences with a loss mask and parse them back, using only Spark expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterline.llm.expressions import let, or_empty
from rosterline.llm.workspace import Workspace, broadcast_if_small

TURNS_PER_SEQUENCE = 512


@dataclass(frozen=True)
class ChatTemplate:
    """Special tokens used to format a sequence: ``<s><|role|>user<|text|>Hi<|more|>Anyone?<|end|>...</s>``.

    Consecutive turns with the same role form a block and are separated by ``more``. A special token inside a role
    or text is escaped by inserting the escape character after its first character. Literal escape characters
    are doubled.

    Attributes:
        reserved: additional strings that the tokenizer would treat as special tokens.
    """

    start: str = "<s>"
    role: str = "<|role|>"
    text: str = "<|text|>"
    more: str = "<|more|>"
    end: str = "<|end|>"
    stop: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )
    escape_character: str = "\N{SYMBOL FOR ESCAPE}"

    def __post_init__(self) -> None:
        markers = self._markers
        if len(self.escape_character) != 1 or any(
            len(token) < 2 or self.escape_character in token
            for token in (*markers, *self.reserved)
        ):
            raise ValueError(
                "control strings need two characters or more, none of them the one escape character"
            )
        if len(set(markers)) < len(markers) or any(
            _can_overlap(left, right) for left in markers for right in markers
        ):
            raise ValueError("markers must differ and must not be able to overlap")

    @property
    def _markers(self) -> tuple[str, ...]:
        return self.start, self.role, self.text, self.more, self.end, self.stop

    def escape(self, text: Column) -> Column:
        token_pattern = "|".join(
            map(_escape_regex, (self.escape_character, *self._markers, *self.reserved))
        )
        return F.regexp_replace(
            text, f"(?s)(?={token_pattern}).", f"$0\\{self.escape_character}"
        )

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(
            text, f"(?s){_escape_regex(self.escape_character)}(.)", "$1"
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted sequence into its original turns, each a struct of ``role`` and ``text``."""

        def parse_block(block: Column) -> Column:
            role = self.unescape(
                F.substring_index(F.substring_index(block, self.text, 1), self.role, -1)
            )
            texts = F.split(
                F.substring_index(block, self.text, -1), _escape_regex(self.more)
            )
            return F.transform(
                texts,
                lambda text: F.struct(
                    role.alias("role"), self.unescape(text).alias("text")
                ),
            )

        return F.flatten(
            F.transform(
                F.array_remove(F.split(formatted, _escape_regex(self.end)), self.stop),
                parse_block,
            )
        )

    def masked_text(self, formatted: Column, spans: Column) -> Column:
        """Return the text covered by the loss spans, concatenated and unescaped."""
        parts = F.transform(
            spans,
            lambda span: F.substring(
                formatted, span["start"] + 1, span["stop"] - span["start"]
            ),
        )
        return self.unescape(F.array_join(parts, ""))


def _escape_regex(text: str) -> str:
    return "".join(f"\\x{{{ord(character):x}}}" for character in text)


def _can_overlap(left: str, right: str) -> bool:
    return (left != right and left in right) or any(
        right.startswith(left[i:]) for i in range(1, len(left))
    )


def sequence_number(turns_per_sequence: int = TURNS_PER_SEQUENCE) -> Column:
    """Return the index of the sequence that a turn belongs to within its conversation."""
    return F.coalesce(F.floor(F.col("turn") / turns_per_sequence), F.lit(0))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_sequence: int = TURNS_PER_SEQUENCE,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training sequences in one shuffle.

    Every row is a turn, including duplicates. Turns are sorted by number, then role and text; null turn numbers
    go last in sequence 0. A null role or text is treated as empty. Rows with a null ``conv_id`` form one conversation.

    Args:
        loss_roles: roles whose text contributes to the training loss.
        turns_per_sequence: longer conversations are split into multiple sequences by turn number, so that a
            very long one is distributed across tasks.

    Returns:
        One row per sequence: ``conv_id``, the ``sequence`` number, the ``formatted`` text, ``n_blocks``, and
        ``loss_spans``, the ``[start, stop)`` code point offsets of each text included in the loss.
    """
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        or_empty("role").alias("role"),
        or_empty("text").alias("text"),
    )
    grouped = turns.groupBy(
        "conv_id", sequence_number(turns_per_sequence).alias("sequence")
    )
    merged = grouped.agg(
        let(F.sort_array(F.collect_list(turn)), _merge_roles).alias("blocks")
    )
    rendered = merged.withColumn(
        "pieces",
        F.flatten(
            F.transform(
                "blocks", lambda block: _render_block(block, template, loss_roles)
            )
        ),
    )
    body = F.array_join(
        F.transform(
            "pieces", lambda piece: F.concat(piece.before, piece.text, piece.after)
        ),
        "",
    )
    return rendered.select(
        "conv_id",
        "sequence",
        F.concat(F.lit(template.start), body, F.lit(template.stop)).alias("formatted"),
        F.size("blocks").cast("long").alias("n_blocks"),
        _loss_spans(F.col("pieces"), len(template.start)).alias("loss_spans"),
    )


def digest_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_sequence: int = TURNS_PER_SEQUENCE,
) -> DataFrame:
    """Format the turns, parse them back and compute digests for verifying the content and loss mask.

    A digest needs the whole conversation in one row. Only conversations that span multiple sequences are
    shuffled again to reassemble them.

    Returns:
        One row per ``conv_id``: ``n_turns``, ``turns_sha256`` (over each turn's role, newline, text and newline),
        ``loss_chars`` and ``loss_sha256`` of the text in the loss spans, ``formatted_chars`` and ``n_blocks``.
    """
    sequence_index = sequence_number(turns_per_sequence)
    conversations = turns.groupBy("conv_id").agg(
        (F.min(sequence_index) < F.max(sequence_index)).alias("long")
    )
    long_ids = Workspace(turns.sparkSession).keep(
        conversations.where("long").select(F.col("conv_id").alias("long_id"))
    )
    long_ids, join_condition = broadcast_if_small(long_ids), F.col(
        "conv_id"
    ).eqNullSafe(F.col("long_id"))

    def round_trip(join_type: str) -> DataFrame:
        selected_turns = turns.select("conv_id", "turn", "role", "text").join(
            long_ids, join_condition, join_type
        )
        return format_conversations(
            selected_turns, template, turns_per_sequence=turns_per_sequence
        ).select(
            "conv_id",
            "sequence",
            template.parse(F.col("formatted")).alias("turns"),
            template.masked_text(F.col("formatted"), F.col("loss_spans")).alias(
                "learnt"
            ),
            F.length("formatted").cast("long").alias("formatted_chars"),
            "n_blocks",
        )

    sorted_sequences = F.sort_array(
        F.collect_list(F.struct("sequence", "turns", "learnt"))
    )
    reassembled = (
        round_trip("left_semi")
        .groupBy("conv_id")
        .agg(
            F.flatten(sorted_sequences["turns"]).alias("turns"),
            F.array_join(sorted_sequences["learnt"], "").alias("learnt"),
            *(F.sum(name).alias(name) for name in ("formatted_chars", "n_blocks")),
        )
    )
    transcript = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return reassembled.unionByName(round_trip("left_anti").drop("sequence")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(transcript, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_blocks",
    )


def _merge_roles(turns: Column) -> Column:
    """Merge consecutive same-role turns into blocks of ``role`` and ``texts``, accumulating indices, not texts."""

    def append_block_start(starts: Column, index: Column) -> Column:
        same_role = F.get(turns, index)["role"].eqNullSafe(
            F.get(turns, index - 1)["role"]
        )
        return F.when(same_role, starts).otherwise(F.array_append(starts, index))

    def build_block(start: Column, next_start: Column) -> Column:
        indices = F.sequence(start, F.coalesce(next_start, F.size(turns)) - 1)
        texts = F.transform(indices, lambda index: F.get(turns, index)["text"])
        return F.struct(F.get(turns, start)["role"].alias("role"), texts.alias("texts"))

    return F.aggregate(
        F.sequence(F.lit(0), F.size(turns) - 1),
        F.array().cast("array<int>"),
        append_block_start,
        lambda starts: F.zip_with(
            starts, F.slice(starts, 2, F.size(starts)), build_block
        ),
    )


def _render_block(
    block: Column, template: ChatTemplate, loss_roles: Sequence[str]
) -> Column:
    """Return each text in a block, escaped, with its surrounding markers and loss flag."""
    header = F.concat(
        F.lit(template.role), template.escape(block["role"]), F.lit(template.text)
    )
    return F.transform(
        block["texts"],
        lambda text, index: F.struct(
            F.when(index == 0, header).otherwise(template.more).alias("before"),
            template.escape(text).alias("text"),
            F.when(index == F.size(block["texts"]) - 1, template.end)
            .otherwise("")
            .alias("after"),
            block["role"].isin(*loss_roles).alias("learnt"),
        ),
    )


def _loss_spans(pieces: Column, offset: int) -> Column:
    def advance(state: Column, piece: Column) -> Column:
        start = state["offset"] + F.length(piece["before"])
        stop = start + F.length(piece["text"])
        appended = F.array_append(
            state["spans"], F.struct(start.alias("start"), stop.alias("stop"))
        )
        spans = F.when(piece["learnt"], appended).otherwise(state["spans"])
        return F.struct(
            (stop + F.length(piece["after"])).alias("offset"), spans.alias("spans")
        )

    empty_spans = F.array().cast("array<struct<start: int, stop: int>>")
    return F.aggregate(
        pieces,
        F.struct(F.lit(offset).alias("offset"), empty_spans.alias("spans")),
        advance,
    )["spans"]
