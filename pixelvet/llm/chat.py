"""Format conversations for training and parse them back, using only Spark expressions.

The template is::

    <s>[SYS]rules[/SYS][INST]question[MORE]afterthought[/INST][REPLY]answer</s>[ROLE]tool[SAYS]result[/ROLE]

Adjacent turns with the same role are merged into one message, separated by ``[MORE]``. A control string
inside a text is escaped by inserting a backslash after its first character, even if it already has
backslashes there. This prevents marker injection and keeps the escaping reversible.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelvet.operators.groups import Groups, apply_by_group_size

BEGIN, NEXT_TURN = "<s>", "[MORE]"
# Opening and closing markers for each role. Other role names are written between NAME_OPEN and NAME_CLOSE.
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
NAME_OPEN = "[ROLE]"
NAME_CLOSE = "[SAYS]"
OTHER_CLOSE = "[/ROLE]"
TRAINED_ROLE = "assistant"

MAX_TURNS = 1_024

_CLOSING_MARKERS = (OTHER_CLOSE, *(closer for _, closer in ROLE_DELIMITERS.values()))
_OPENING_MARKERS = (NAME_CLOSE, *(opener for opener, _ in ROLE_DELIMITERS.values()))
_CONTROL_STRINGS = (BEGIN, NEXT_TURN, NAME_OPEN, *_OPENING_MARKERS, *_CLOSING_MARKERS)
# A cheap lookahead that lets the regex skip characters that cannot start a marker.
_FIRST_CHAR_LOOKAHEAD = (
    f"(?=[{re.escape(''.join(sorted({marker[0] for marker in _CONTROL_STRINGS})))}])"
)
# Match the first character of a control string, regardless of how many times it has been escaped.
_MARKER_START_PATTERNS = (
    rf"{re.escape(marker[0])}(?=\\*+{re.escape(marker[1:])})"
    for marker in _CONTROL_STRINGS
)
_CONTROL_START_PATTERN = (
    f"{_FIRST_CHAR_LOOKAHEAD}(?:{'|'.join(_MARKER_START_PATTERNS)})"
)

_MESSAGES_TYPE = "ARRAY<STRUCT<role: STRING, texts: ARRAY<STRING>>>"
_LOSS_SPANS_TYPE = "ARRAY<STRUCT<start: INT, length: INT>>"


def format_conversations(turns: DataFrame, max_turns: int = MAX_TURNS) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training samples.

    Returns ``conv_id``, ``part``, ``n_messages``, ``formatted`` and ``loss_spans``, the zero-based code
    point spans of assistant text in ``formatted``. Conversations longer than ``max_turns`` are split into
    multiple samples, numbered by ``part`` from 0, so that each row fits in a task's memory.

    Turns are sorted by number (nulls last), then by role and text. Duplicate rows are kept as separate
    turns. A null role or text is treated as empty, and long text is not truncated. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input yields no rows.
    """
    filled_cols = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    normalized_df = turns.select(
        "conv_id", F.isnull("turn").alias("unnumbered"), "turn", *filled_cols
    )

    def collect_turns(df: DataFrame, strategy: Groups) -> DataFrame:
        indexed_df = strategy.with_position(
            df, ["unnumbered", "turn", "role", "text"], "position"
        )
        grouped = indexed_df.groupBy(
            "conv_id", F.expr(f"position DIV {max_turns}").alias("part")
        )
        return grouped.agg(
            F.sort_array(F.collect_list(F.struct("position", "role", "text"))).alias(
                "turns"
            )
        )

    messages_df = apply_by_group_size(
        normalized_df, ["conv_id"], "turn", collect_turns
    ).withColumn("messages", _merge_adjacent_turns(F.col("turns")))
    segments_df = messages_df.withColumn(
        "pieces", F.flatten(F.transform("messages", _pieces))
    )
    return segments_df.select(
        "conv_id",
        "part",
        F.size("messages").alias("n_messages"),
        F.concat(F.lit(BEGIN), F.array_join("pieces.text", "")).alias("formatted"),
        _compute_loss_spans(F.col("pieces")).alias("loss_spans"),
    )


def parse_turns(formatted: Column | str = "formatted") -> Column:
    """Parse a sample's formatted text into an array of structs with ``role`` and ``text``, one per turn."""

    def parse_message(message: Column) -> Column:
        custom_role = unescape(
            F.substring(
                F.substring_index(message, NAME_CLOSE, 1),
                len(NAME_OPEN) + 1,
                F.length(message),
            )
        )
        role = F.coalesce(
            *(
                F.when(message.startswith(opener), role)
                for role, (opener, _) in ROLE_DELIMITERS.items()
            ),
            custom_role,
        )
        texts = F.split(
            F.split(message, _build_marker_pattern(*_OPENING_MARKERS), 2)[1],
            _build_marker_pattern(NEXT_TURN),
        )
        return F.transform(
            texts,
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    messages = F.filter(
        F.split(formatted, _build_marker_pattern(BEGIN, *_CLOSING_MARKERS)),
        lambda message: message != "",
    )
    return F.flatten(F.transform(messages, parse_message))


def extract_loss_text(
    formatted: Column | str = "formatted", loss_spans: Column | str = "loss_spans"
) -> Column:
    """Return the unescaped text of a sample's loss spans, concatenated without a separator."""
    texts = F.transform(
        loss_spans,
        lambda span: unescape(F.substring(formatted, span.start + 1, span.length)),
    )
    return F.array_join(texts, "")


def escape(text: Column) -> Column:
    """Escape control strings in ``text`` so that they are not parsed as markers."""
    return F.regexp_replace(text, _CONTROL_START_PATTERN, r"$0\\")


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by ``escape``."""
    return F.regexp_replace(text, rf"({_CONTROL_START_PATTERN})\\", "$1")


def _build_marker_pattern(*markers: str) -> str:
    return f"{_FIRST_CHAR_LOOKAHEAD}(?:{'|'.join(map(re.escape, markers))})"


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge ordered turns into messages, combining the texts of adjacent turns with the same role."""

    def merge_turn(messages: Column, turn: Column) -> Column:
        last_message = F.try_element_at(messages, F.lit(-1))
        merged_message = last_message.withField(
            "texts", F.array_append(last_message.texts, turn.text)
        )
        with_merged_message = F.array_append(
            F.slice(messages, 1, F.size(messages) - 1), merged_message
        )
        with_new_message = F.array_append(
            messages,
            F.struct(turn.role.alias("role"), F.array(turn.text).alias("texts")),
        )
        return F.when(last_message.role == turn.role, with_merged_message).otherwise(
            with_new_message
        )

    return F.aggregate(turns, F.array().cast(_MESSAGES_TYPE), merge_turn)


def _pieces(message: Column) -> Column:
    """Return a message's marker and escaped text segments, each flagged with whether it contributes to the loss."""

    def make_segment(text: Column, is_trained: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(is_trained).alias("is_trained"))

    def get_delimiter(side: int, default: Column) -> Column:
        return F.coalesce(
            *(
                F.when(message.role == role, pair[side])
                for role, pair in ROLE_DELIMITERS.items()
            ),
            default,
        )

    def format_turn(text: Column, index: Column) -> Column:
        opener = get_delimiter(
            0, F.concat(F.lit(NAME_OPEN), escape(message.role), F.lit(NAME_CLOSE))
        )
        prefix = F.when(index == 0, opener).otherwise(NEXT_TURN)
        return F.array(
            make_segment(prefix),
            make_segment(escape(text), message.role == TRAINED_ROLE),
        )

    return F.array_append(
        F.flatten(F.transform(message.texts, format_turn)),
        make_segment(get_delimiter(1, F.lit(OTHER_CLOSE))),
    )


def _compute_loss_spans(segments: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        length = F.length(segment.text)
        with_new_span = F.array_append(
            acc.spans, F.struct(acc.offset.alias("start"), length.alias("length"))
        )
        spans = F.when(segment.is_trained, with_new_span).otherwise(acc.spans)
        return F.struct((acc.offset + length).alias("offset"), spans.alias("spans"))

    initial = F.struct(
        F.lit(len(BEGIN)).alias("offset"),
        F.array().cast(_LOSS_SPANS_TYPE).alias("spans"),
    )
    return F.aggregate(segments, initial, accumulate_spans, lambda acc: acc.spans)
