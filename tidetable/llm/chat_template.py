r"""Render canonical turns as training text with a loss mask, and parse them back.

A turn is ``### ROLE: TEXT</turn>`` followed by a newline. Delimiters inside roles and texts are
backslash-escaped, giving ``#\#\#`` and ``<\/turn>``, and literal backslashes are doubled. This
prevents text from injecting a turn, and unescaping restores the original exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_remove,
    col,
    concat,
    expr,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from tidetable.llm.chat_layouts import LAYOUTS, Layouts, normalize_turns
from tidetable.llm.expressions import let

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"
TRAINED_ROLE = "assistant"

_ESCAPED_IN_TEXT = r"\\|#(?<=##)|/(?<=</)(?=turn>)"
_ESCAPED_IN_ROLE = rf"{_ESCAPED_IN_TEXT}| (?<=: )"


def format_chats(
    records: DataFrame, column: str, layouts: Layouts = LAYOUTS
) -> DataFrame:
    """Add the ``normalize_turns`` columns, plus ``formatted`` and its ``loss_spans``.

    A span is the zero-based ``start`` and the ``length`` of one assistant text, in code points. The
    parts of a conversation can be formatted separately and concatenated. A record without turns
    produces an empty string, and one that matches no layout produces nulls.
    """
    turns = col("turns")
    return normalize_turns(records, column, layouts).withColumns(
        {"formatted": render(turns), "loss_spans": loss_spans(turns)}
    )


def render(turns: Column) -> Column:
    """Render an array of ``role`` and ``text`` structs as training text."""
    end = lit(TURN_END)
    rendered = transform(
        turns,
        lambda turn: concat(_render_turn_header(turn), _render_turn_body(turn), end),
    )
    return array_join(rendered, "")


def loss_spans(turns: Column) -> Column:
    """Return the spans of the ``TRAINED_ROLE`` texts within the rendered turns."""

    def measure_turn(turn: Column) -> Column:
        is_trained = (turn.role == TRAINED_ROLE).alias("is_trained")
        header_length = length(_render_turn_header(turn))
        body_length = length(_render_turn_body(turn))
        return struct(
            is_trained, header_length.alias("opening"), body_length.alias("body")
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.position + turn.opening
        span = struct(start.alias("start"), turn.body.alias("length"))
        spans = when(turn.is_trained, array_append(acc.spans, span)).otherwise(
            acc.spans
        )
        return struct(
            (start + turn.body + len(TURN_END)).alias("position"), spans.alias("spans")
        )

    empty_spans = "cast(array() AS array<struct<start: int, length: int>>)"
    initial_state = expr(f"struct(0 AS position, {empty_spans} AS spans)")
    return aggregate(
        transform(turns, measure_turn), initial_state, accumulate_spans
    ).spans


def parse_turns(formatted: Column) -> Column:
    """Parse training text back into an array of ``role`` and ``text`` structs."""

    def parse_turn(turn: Column) -> Column:
        def unescape_fields(parts: Column) -> Column:
            return struct(
                _unescape(parts[0]).alias("role"), _unescape(parts[1]).alias("text")
            )

        return let(
            split(substr(turn, lit(len(TURN_START) + 1)), ROLE_END, 2), unescape_fields
        )

    return transform(array_remove(split(formatted, TURN_END), ""), parse_turn)


def extract_trained_text(formatted: Column, spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""
    texts = transform(
        spans, lambda span: substring(formatted, span.start + 1, span.length)
    )
    return _unescape(array_join(texts, ""))


def _render_turn_header(turn: Column) -> Column:
    role = regexp_replace(turn.role, _ESCAPED_IN_ROLE, r"\\$0")
    return concat(lit(TURN_START), role, lit(ROLE_END))


def _render_turn_body(turn: Column) -> Column:
    return regexp_replace(turn.text, _ESCAPED_IN_TEXT, r"\\$0")


def _unescape(text: Column) -> Column:
    return regexp_replace(text, r"(?s)\\(.)", "$1")
