"""Strict parsing of flat JSON objects with ``from_json``.

On its own, ``from_json`` ignores trailing content after the first value and parses ``1.5`` and ``"1.5"`` as the
same string. To work around both, a marker space is inserted after every quote before parsing. It has no effect
after a closing quote, but after an opening quote it identifies a string, since no other JSON value starts with a
space. The payload is then wrapped in an array that ends with a sentinel object whose key is unmarked. No payload
can forge that key, so the sentinel is the second element only if the payload was exactly one value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    octet_length,
    regexp_replace,
    replace,
    struct,
    substr,
    when,
)

from tallyhouse.functions.columns import with_computed_once

_QUOTE_MARKER = " "
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
}

# Rewrite escaped backslashes and quotes as Unicode escapes first, so that every remaining quote is a delimiter.
_ESCAPE_REPLACEMENTS = (("\\\\", "\\u005c"), ('\\"', "\\u0022"))

# The parser rejects keys over 50,000 bytes and the limit is not configurable. This many characters always fit.
_KEY_LENGTH_LIMIT = 10_000
_STRING_CONTENT = r'(?:[^"\\\x00-\x1f]++|\\[/bfnrt]|\\u\p{XDigit}{4})*+'
# Matches any string and captures its content, unless it is an oversized, well-formed key.
_STRING = rf'"(?:(?=[^"]{{{_KEY_LENGTH_LIMIT}}}){_STRING_CONTENT}(?="\s*+:)|([^"]*+))"'


def _mark_quotes(text: Column) -> Column:
    """Insert the marker after every quote and blank out keys that are too long to be requested as fields."""
    normalized = text
    for old, new in _ESCAPE_REPLACEMENTS:
        normalized = replace(normalized, lit(old), lit(new))
    shortened = when(
        octet_length(text) > 4 * _KEY_LENGTH_LIMIT,
        regexp_replace(normalized, _STRING, '"$1"'),
    )
    return replace(shortened.otherwise(normalized), lit('"'), lit('"' + _QUOTE_MARKER))


def with_json_fields(
    df: DataFrame, text: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add ``is_object`` (whether ``text`` is exactly one strict JSON object) and ``json`` (the requested fields).

    Missing and null fields are null, and duplicate keys resolve to the last value. Extract non-null values with
    ``json_string`` or ``json_string_or_integer``.
    """
    fields_ddl = ", ".join(f"`{_QUOTE_MARKER}{name}`: string" for name in field_names)
    envelope = from_json(
        concat(lit('{"items":['), _mark_quotes(text), lit(',{"last":true}]}')),
        f"items array<struct<{fields_ddl}, last: boolean>>, error string",
        _OPTIONS,
    )
    payload = get("envelope.items", 0)
    sentinel = get("envelope.items", 1)
    is_object = (
        col("envelope.error").isNull()
        & payload.isNotNull()
        & sentinel["last"].isNotNull()
    )
    return with_computed_once(df, envelope=envelope).select(
        *df.columns,
        is_object.alias("is_object"),
        struct(
            *[payload[_QUOTE_MARKER + name].alias(name) for name in field_names]
        ).alias("json"),
    )


def json_string(value: Column) -> Column:
    """Return the field's value if it is a JSON string, otherwise null."""
    return when(
        value.startswith(_QUOTE_MARKER), substr(value, lit(len(_QUOTE_MARKER) + 1))
    )


def json_string_or_integer(value: Column) -> Column:
    """Return the field's value as a string if it is a JSON string or integer, otherwise null."""
    return json_string(value).when(value.rlike(r"\A-?\d+\z"), value)
