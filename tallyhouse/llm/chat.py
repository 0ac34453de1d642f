"""Format conversations for fine-tuning and parse them back, using only Spark expressions.

Turns are collected and sorted, adjacent turns with the same role are merged into a message, and
messages are wrapped in the template's markers. Formatting is lossless: merged turns are separated
by a marker, and literal markers in the text are escaped to prevent turn injection.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_remove,
    coalesce,
    col,
    concat,
    flatten,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from tallyhouse.llm.expressions import let
from tallyhouse.operators.checkpoints import checkpoint
from tallyhouse.operators.frames import named, collect_ordered_list
from tallyhouse.operators.lookups import Lookup
from tallyhouse.operators.ranking import with_global_ranks

SEGMENT_TURNS = 256

_SEGMENT_KEY = ["conv_id", "segment", "is_split"]
_TURN_ORDER = ["has_no_turn", "turn", "role", "text"]
_MARKER = re.compile(r"[<\[][^<>\[\]\\]+[>\]]")


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that define a chat format, each enclosed in angle or square brackets.

    ``roles`` maps each role to its opening and closing markers. Any other role has its name written
    between the first two ``other_role`` markers and is closed by the third. The loss mask covers
    text from ``trained_role`` and, if ``trains_closing`` is set, its messages' closing markers.
    """

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYS]", "[/SYS]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[REPLY]", "</s>"),
        }
    )
    other_role: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    next_turn: str = "[MORE]"
    trained_role: str = "assistant"
    trains_closing: bool = False

    def __post_init__(self):
        if invalid := [
            marker for marker in self.markers if not _MARKER.fullmatch(marker)
        ]:
            raise ValueError(f"Not a marker in one pair of brackets: {invalid}")
        if len(set(self.markers)) < len(self.markers):
            raise ValueError("Only closing markers may be shared")

    @property
    def closings(self) -> list[str]:
        return sorted(
            {self.other_role[2], *(closing for _, closing in self.roles.values())}
        )

    @property
    def markers(self) -> list[str]:
        openings = [opening for opening, _ in self.roles.values()]
        return [
            self.begin,
            self.next_turn,
            *self.other_role[:2],
            *openings,
            *self.closings,
        ]

    def escaped(self, text: Column) -> Column:
        """Insert a backslash after each marker's opening bracket, even if already escaped."""
        return regexp_replace(text, self._brackets(before_backslash=False), r"$0\\")

    def unescaped(self, text: Column) -> Column:
        return regexp_replace(
            text, rf"({self._brackets(before_backslash=True)})\\", "$1"
        )

    def _brackets(self, before_backslash: bool) -> str:
        backslashes = r"\\++" if before_backslash else r"\\*+"
        return "|".join(
            f"{re.escape(marker[0])}(?={backslashes}{re.escape(marker[1:])})"
            for marker in self.markers
        )


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Other columns are ignored. The result has ``conv_id``, ``segment``, the ``formatted`` text and
    its ``loss_spans``, each a zero-based ``start`` and a ``length`` in code points. A conversation
    normally produces one row, with segment 0. To bound row size, conversations with more than
    ``segment_turns`` turns are split across rows and flagged with ``is_split``.

    Null text and roles are treated as empty strings. Duplicate rows are kept as separate turns.
    Ties on turn number are broken by role and text, null turn numbers sort last, and turns with a
    null ``conv_id`` are grouped into one conversation.
    """
    if segment_turns < 1:
        raise ValueError("A segment needs a turn")
    filled = {name: coalesce(name, lit("")) for name in ("role", "text")}
    clean_df = turns.select(
        "conv_id", isnull("turn").alias("has_no_turn"), "turn", *named(filled)
    )
    sorted_turns = collect_ordered_list(
        struct("role", "text"), "has_no_turn", "turn"
    ).alias("turns")
    segments = (
        _assign_segments(clean_df, segment_turns)
        .groupBy(*_SEGMENT_KEY)
        .agg(sorted_turns)
    )

    rendered = transform(
        _merge_adjacent_turns(col("turns")),
        lambda message: _message_fragments(message, template),
    )
    fragments = array_prepend(flatten(rendered), _fragment(lit(template.begin)))
    return segments.select(
        *_SEGMENT_KEY, inline(array(let(fragments, _concat_fragments)))
    )


def parse_turns(formatted: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Parse formatted text back into its original turns, as structs of ``role`` and ``text``."""
    role_prefix, role_suffix, _ = template.other_role
    role_by_marker = {opening: role for role, (opening, _) in template.roles.items()}
    other_role_pattern = f"{re.escape(role_prefix)}(.*?){re.escape(role_suffix)}"
    opening = (
        f"(?s)^(?:{'|'.join([*map(re.escape, role_by_marker), other_role_pattern])})"
    )

    def parse_message(message: Column) -> Column:
        role_cases = [
            when(message.startswith(marker), role)
            for marker, role in role_by_marker.items()
        ]
        role = coalesce(
            *role_cases, template.unescaped(regexp_extract(message, opening, 1))
        )
        texts = split(
            regexp_replace(message, opening, ""), re.escape(template.next_turn)
        )
        return transform(
            texts,
            lambda text: struct(
                role.alias("role"), template.unescaped(text).alias("text")
            ),
        )

    body = substr(formatted, lit(len(template.begin) + 1))
    messages = array_remove(
        split(body, "|".join(map(re.escape, template.closings))), ""
    )
    return flatten(transform(messages, parse_message))


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = DEFAULT_TEMPLATE
) -> Column:
    """Concatenate the unescaped text of all loss spans, in order and without a separator."""

    def extract_span(span: Column) -> Column:
        return template.unescaped(substr(formatted, span["start"] + 1, span["length"]))

    return array_join(transform(loss_spans, extract_span), "")


def _assign_segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Add ``segment`` and ``is_split``. Only long conversations are ranked, in bounded ranges.

    ``is_split`` is a literal in each branch of the union, so filtering on it prunes one branch.
    """
    unsplit_cols = {"segment": lit(0).cast("long"), "is_split": lit(False)}
    oversized = checkpoint(
        turns.groupBy("conv_id").count().filter(col("count") > segment_turns)
    )
    if not oversized.count:
        return turns.withColumns(unsplit_cols)

    oversized_ids = Lookup.of(oversized.rows.select("conv_id"))
    short_turns = oversized_ids.joined_to(turns, ["conv_id"], "left_anti").withColumns(
        unsplit_cols
    )
    long_turns = oversized_ids.joined_to(turns, ["conv_id"], "left_semi")
    with_row_ids = checkpoint(
        long_turns.withColumn("row_id", monotonically_increasing_id())
    )
    ranked_df = with_global_ranks(with_row_ids, [*_TURN_ORDER, "row_id"], ["conv_id"])
    split_turns = ranked_df.selectExpr(
        *turns.columns, f"rows_before DIV {segment_turns}", "true"
    )
    return short_turns.union(split_turns)


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge adjacent turns with the same role into message structs of ``role`` and ``texts``."""

    def merge_turn(messages: Column, turn: Column) -> Column:
        last = try_element_at(messages, lit(-1))
        same_role = last["role"].eqNullSafe(turn["role"])
        previous = F.slice(messages, 1, size(messages) - same_role.cast("int"))
        texts = array_append(
            when(same_role, last["texts"]).otherwise(array()), turn["text"]
        )
        return array_append(
            previous, struct(turn["role"].alias("role"), texts.alias("texts"))
        )

    empty_messages = array().cast("array<struct<role string, texts array<string>>>")
    return aggregate(turns, empty_messages, merge_turn)


def _message_fragments(message: Column, template: ChatTemplate) -> Column:
    """Render a message as marker and escaped text fragments, each with a loss mask flag."""
    role = message["role"]
    role_prefix, role_suffix, other_closing = map(lit, template.other_role)
    other_opening = concat(role_prefix, template.escaped(role), role_suffix)
    roles = template.roles.items()
    opening = coalesce(
        *(when(role == name, markers[0]) for name, markers in roles), other_opening
    )
    closing = coalesce(
        *(when(role == name, markers[1]) for name, markers in roles), other_closing
    )
    is_trained = role == template.trained_role

    def render_turn(text: Column, position: Column) -> Column:
        marker = when(position == 0, opening).otherwise(template.next_turn)
        return array(_fragment(marker), _fragment(template.escaped(text), is_trained))

    closing_fragment = _fragment(closing, is_trained & lit(template.trains_closing))
    return array_append(
        flatten(transform(message["texts"], render_turn)), closing_fragment
    )


def _fragment(text: Column, is_trained: Column | bool = False) -> Column:
    return struct(text.alias("text"), lit(is_trained).alias("is_trained"))


def _concat_fragments(fragments: Column) -> Column:
    def update_spans(acc: Column, fragment: Column) -> Column:
        start = acc["chars"]
        spans = acc["spans"]
        length = F.length(fragment["text"])
        extended_spans = array_append(
            spans, struct(start.alias("start"), length.alias("length"))
        )
        spans = when(fragment["is_trained"] & (length > 0), extended_spans).otherwise(
            spans
        )
        return struct((start + length).alias("chars"), spans.alias("spans"))

    acc_type = "struct<chars int, spans array<struct<start int, length int>>>"
    spans = aggregate(fragments, struct(lit(0), array()).cast(acc_type), update_spans)[
        "spans"
    ]
    formatted = array_join(fragments["text"], "")
    return struct(formatted.alias("formatted"), spans.alias("loss_spans"))
