"""Tokenization and text helpers. Unicode is not normalized, so composed and decomposed accents differ."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    size,
    try_validate_utf8,
    zip_with,
)

# A Unicode letter, digit or underscore. Java's \w matches only ASCII.
WORD_CHARACTER = r"[\p{L}\p{N}_]"

# One or more characters other than space, tab, line feed, carriage return and form feed.
_TOKEN = r"[^ \t\n\r\f]+"
_NON_WHITESPACE = r"\P{IsWhite_Space}"


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def whitespace_tokens(text: Column) -> Column:
    """Tokenize on ASCII whitespace, preserving case and punctuation."""
    return _extract_matches(text, _TOKEN)


def tag_words(tag: Column) -> Column:
    """Lowercase the tag and extract tokens of two or more word characters, in order."""
    return _extract_matches(lower(tag), WORD_CHARACTER + "{2,}")


def word_bigrams(words: Column) -> Column:
    """Return each pair of adjacent words as a space-separated bigram."""
    count = greatest(size(words) - 1, lit(0))
    return zip_with(
        F.slice(words, 1, count),
        F.slice(words, 2, count),
        lambda a, b: concat_ws(" ", a, b),
    )


def word_pieces(text: Column) -> Column:
    """Split ``text`` into runs of word characters and individual non-word characters."""
    return _extract_matches(text, f"(?s){WORD_CHARACTER}+|.")


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is empty or only Unicode whitespace. Return null for null input."""
    return ~text.rlike(_NON_WHITESPACE)


def strip_whitespace(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace. Return null if the result is empty."""
    return nullif(
        regexp_extract(text, f"(?s){_NON_WHITESPACE}(?:.*{_NON_WHITESPACE})?", 0),
        lit(""),
    )


def contains_text(text: Column, term: Column, ignore_case: bool = False) -> Column:
    """Check whether ``term`` is a substring of ``text``."""
    return lower(text).contains(lower(term)) if ignore_case else text.contains(term)


def contains_whole_word(
    text: Column, term: Column, ignore_case: bool = False
) -> Column:
    """Check whether the literal, non-empty ``term`` occurs with no word character directly before or after it.

    Word boundaries are checked on the original text, as lowercasing can expand a letter to include a combining mark.
    """
    escaped_term = regexp_replace(term, r"\p{Punct}", r"\\$0")
    flags = "siu" if ignore_case else "s"
    # Consume the prefix to match whole code points; a lookbehind would see only half of a surrogate pair.
    prefix = rf"(?{flags})\A(?:.*?(?!{WORD_CHARACTER}).)??"
    suffix = f"(?!{WORD_CHARACTER})"
    pattern = concat(lit(prefix), escaped_term, lit(suffix))
    return (
        (term != "")
        & contains_text(text, term, ignore_case)
        & regexp_like(text, pattern)
    )


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8. Return null if they are not valid UTF-8."""
    return try_validate_utf8(data.cast("string"))
