"""Render normalized chat turns as training text with a loss mask, and parse that text back, using only Spark SQL.

A turn is ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. Within roles and texts, a backslash
is inserted after every ``<`` that precedes a ``|`` or a backslash, so content cannot inject a special token.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    every,
    floor,
    lit,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from tallyhouse.functions.columns import union_by_name, with_computed_once
from tallyhouse.llm.documents import unique_column_name

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURNS_PER_PART = 256


def _replace(text: Column, old: str, new: str) -> Column:
    return replace(text, lit(old), lit(new))


def escape(text: Column) -> Column:
    """Escape special tokens in the text. Use ``unescape`` to restore the original."""
    return _replace(_replace(text, "<\\", "<\\\\"), "<|", "<\\|")


def unescape(text: Column) -> Column:
    """Restore the original text from the output of ``escape``."""
    return _replace(text, "<\\", "<")


def _escape_turn(turn: Column) -> Column:
    """Escape a turn's role and text. A newline terminates the role, so newlines within it are also escaped."""
    role, text = (escape(coalesce(turn[name], lit(""))) for name in ("role", "text"))
    return struct(_replace(role, "\n", "<\\n").alias("role"), text.alias("text"))


def _loss_spans(turns: Column, loss_roles: Sequence[str]) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["end"] + len(TURN_START) + F.length(turn["role"]) + 1
        length = F.length(turn["text"])
        appended = array_append(
            acc["spans"], struct(start.alias("start"), length.alias("length"))
        )
        spans = when(turn["role"].isin(*loss_roles), appended).otherwise(acc["spans"])
        return struct(
            (start + length + len(TURN_END)).alias("end"), spans.alias("spans")
        )

    initial = struct(
        lit(0).alias("end"),
        array().cast("array<struct<start: int, length: int>>").alias("spans"),
    )
    return aggregate(turns, initial, accumulate_spans)["spans"]


def format_chats(
    chats: DataFrame, loss_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Render each row's ``turns`` as ``formatted`` text and add ``loss_spans`` for the text of ``loss_roles``.

    Each span has a zero-based ``start`` and a ``length``, in code points. Null roles and texts are treated as empty;
    null ``turns`` produce null. Existing columns with either output name are replaced, and the rest pass through.
    """
    turns_col, text_col, spans_col = (
        unique_column_name(chats, name) for name in ("_escaped", "_text", "_spans")
    )
    start, newline, end = map(lit, (TURN_START, "\n", TURN_END))
    rendered = transform(
        turns_col, lambda turn: concat(start, turn["role"], newline, turn["text"], end)
    )
    new_columns = {
        text_col: array_join(rendered, ""),
        spans_col: _loss_spans(col(turns_col), loss_roles),
    }
    chats = with_computed_once(
        chats.withColumn(turns_col, transform("turns", _escape_turn)), **new_columns
    )
    return chats.withColumns(
        {"formatted": col(text_col), "loss_spans": col(spans_col)}
    ).drop(turns_col, text_col, spans_col)


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into an array of turns."""

    def parse_turn(segment: Column) -> Column:
        role = substring_index(segment, "\n", 1)
        text = substring(
            segment,
            F.length(role) + 2,
            F.length(segment) - F.length(role) - 1 - len(TURN_END),
        )
        return struct(
            unescape(_replace(role, "<\\n", "\n")).alias("role"),
            unescape(text).alias("text"),
        )

    return transform(
        array_remove(split(formatted, rf"\Q{TURN_START}\E"), ""), parse_turn
    )


def learned_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract the unescaped text covered by each span of the loss mask."""
    return transform(
        loss_spans,
        lambda span: unescape(substring(formatted, span["start"] + 1, span["length"])),
    )


def group_turns(df: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Group rows of ``conv_id``, ``turn``, ``role`` and ``text`` into a ``turns`` array per ``conv_id`` and ``part``.

    Each part covers ``turns_per_part`` turn numbers, so a very long conversation is spread across tasks.
    Concatenating its formatted parts in order gives the full formatted text. ``whole`` is true when part 0 is the
    conversation's only part, in which case no further shuffle is needed to reassemble it.

    Null turn numbers sort last. Ties are broken by role and text, with nulls treated as empty strings. Rows with a
    null id form a single conversation.
    """
    turn_number = coalesce(col("turn").cast("long"), lit(2**63 - 1)).alias("number")
    turn = struct(
        *[coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    ).alias("turn")
    part = floor(col("number") / turns_per_part).alias("part")
    entries = df.select("conv_id", turn_number, turn).select(
        "conv_id", part, struct("number", "turn").alias("entry")
    )
    # Marker rows (null entry) in part 0 indicate that other parts exist. They are combined map-side before the shuffle.
    markers = entries.filter("part != 0").select("conv_id", lit(0).alias("part"))
    sorted_turns = sort_array(collect_list("entry"))["turn"].alias("turns")
    is_whole = every((col("part") == 0) & col("entry").isNotNull()).alias("whole")
    return (
        union_by_name([entries, markers])
        .groupBy("conv_id", "part")
        .agg(sorted_turns, is_whole)
        .filter(size("turns") > 0)
    )
