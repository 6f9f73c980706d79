"""Format conversations as ChatML training text with a loss mask, and parse them back, using only built-in functions.

A turn is serialized as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. Marker-like sequences
in roles and texts are escaped, so message content cannot end its turn or impersonate another role.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    length,
    lit,
    octet_length,
    replace,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from carequeue.functions.columns import ColumnOrName, column, alias_columns
from carequeue.llm.expressions import bind_once
from carequeue.llm.reply_trees import select_best_branches

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# (plain, escaped) pairs, applied in order. The ampersand is escaped first so that the other escapes are reversible.
_TEXT_ESCAPES = (("&", "&amp;"), ("<|", "&lt;|"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", "&#10;"))

_Escapes = Sequence[tuple[str, str]]


def format_reply_trees(
    messages: DataFrame,
    branches: int = 1,
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format each branch returned by ``select_best_branches`` as one conversation.

    Returns ``conv_id``, ``branch``, ``branch_score``, the ``formatted`` text and its ``loss_spans``. Each turn whose
    role is in ``trained_roles`` gets a span over its text, excluding markers: ``start`` (0-based) and ``length`` in
    code points, and ``byte_start`` and ``byte_length`` in UTF-8 bytes. A null role or text is treated as an empty
    string, and text is never truncated. Empty input yields no rows.
    """
    branch_columns = ["conv_id", "branch", "branch_score"]
    header = concat(lit(TURN_START), _escape("role", _ROLE_ESCAPES), lit("\n"))
    turns = select_best_branches(messages, branches).select(
        *branch_columns,
        "turn",
        *alias_columns(
            header=header,
            body=_escape("text"),
            trained=col("role").isin(*trained_roles),
        ),
    )

    running_window = (
        Window.partitionBy("conv_id", "branch")
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    span_fields = []
    for prefix, length_fn in (("", length), ("byte_", octet_length)):
        end = F.sum(length_fn("header") + length_fn("body") + len(TURN_END)).over(
            running_window
        ) - len(TURN_END)
        span_fields += [
            (end - length_fn("body")).cast("int").alias(f"{prefix}start"),
            length_fn("body").alias(f"{prefix}length"),
        ]
    turn_columns = alias_columns(
        text=concat("header", "body", lit(TURN_END)),
        span=when(col("trained"), struct(*span_fields)),
    )

    sorted_turns = sort_array(collect_list(struct("turn", "text", "span")))
    conversations = (
        turns.select(*branch_columns, "turn", *turn_columns)
        .groupBy(*branch_columns)
        .agg(sorted_turns.alias("turns"))
    )
    spans = array_compact("turns.span")
    return conversations.select(
        *branch_columns,
        *alias_columns(formatted=array_join("turns.text", ""), loss_spans=spans),
    )


def parse_turns(formatted: ColumnOrName) -> Column:
    """Parse a formatted conversation into an array with the unescaped ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = substring_index(turn, "\n", 1)
        text = substring(
            turn, length(role) + 2, length(turn) - length(role) - 1 - len(TURN_END)
        )
        return struct(
            *alias_columns(role=_unescape(role, _ROLE_ESCAPES), text=_unescape(text))
        )

    return transform(
        F.filter(split(formatted, rf"\Q{TURN_START}\E"), lambda turn: turn != ""),
        parse_turn,
    )


def extract_loss_texts(formatted: ColumnOrName, loss_spans: ColumnOrName) -> Column:
    """Return the unescaped text of each loss span."""

    def extract_spans(encoded: Column) -> Column:
        parts = transform(
            loss_spans,
            lambda span: substring(
                encoded, span["byte_start"] + 1, span["byte_length"]
            ),
        )
        return transform(parts, lambda part: _unescape(part.cast("string")))

    return bind_once(column(formatted).cast("binary"), extract_spans)


def _escape(text: ColumnOrName, escapes: _Escapes = _TEXT_ESCAPES) -> Column:
    text = coalesce(text, lit(""))
    for plain, escaped in escapes:
        text = replace(text, lit(plain), lit(escaped))
    return text


def _unescape(text: Column, escapes: _Escapes = _TEXT_ESCAPES) -> Column:
    for plain, escaped in reversed(escapes):
        text = replace(text, lit(escaped), lit(plain))
    return text
