"""Strict CSV field parsing and type casting.

Spark's CSV reader tolerates unescaped quotes and reads ``NaN`` or ``1e3`` as numbers. These helpers treat such
lines as malformed, so that they are quarantined instead of silently coerced.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    is_valid_utf8,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import DataType

from tallyhouse.schemas import DOUBLE, LONG, TEXT

# A quoted field with inner quotes doubled, or an unquoted one with no comma or quote. Backslash is not an escape.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_INTEGER = r"\A[+-]?\d+\z"
_PLAIN_NUMBER = r"\A[+-]?\d+(?:\.\d+)?\z"


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving their quotes. Return null if the quoting is malformed."""
    quoted_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z"), quoted_fields
    )


def unquote_field(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Return null if the field is empty."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def parse_field_values(line: Column) -> Column:
    """Parse a line into unquoted fields, with empty ones as empty strings. Return null for invalid quoting or UTF-8."""
    values = transform(
        split_fields(line), lambda field: coalesce(unquote_field(field), lit(""))
    )
    return when(is_valid_utf8(line), values)


def is_plain_number(value: Column) -> Column:
    """Check whether ``value`` consists of digits with an optional sign and an optional fractional part."""
    return value.rlike(_PLAIN_NUMBER)


def try_cast_value(value: Column, data_type: DataType) -> Column:
    """Cast ``value`` to a string, long or finite double. Return null if it is not valid for the type."""
    if data_type == TEXT:
        return value
    if data_type == LONG:
        return when(value.rlike(_INTEGER), value.try_cast("long"))
    if data_type == DOUBLE:
        number = value.try_cast("double")
        return when(is_plain_number(value) & (F.abs(number) < float("inf")), number)
    raise ValueError(f"CSV fields cannot be read as {data_type.simpleString()}.")
