"""Shared column helpers for document tables, which have ``doc_id``, ``text`` and optionally other columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)


def text_or_empty(column: str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit("")).alias("text")


def doc_id() -> Column:
    """Return the document id as a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def doc_key() -> Column:
    """Build a non-null key from the id and text hash, to distinguish documents with null or duplicate ids."""
    return concat_ws(":", "doc_id", xxhash64("text")).alias("doc_key")


def document_sort_key(*tiebreakers: str) -> Column:
    """Build a struct that sorts by ascending ``doc_id`` (nulls last), then ``doc_key``, then ``tiebreakers``."""
    return struct(
        col("doc_id").isNull().alias("unnamed"), "doc_id", "doc_key", *tiebreakers
    )


def nest_row(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, and add ``extra_columns``."""
    return docs.select(struct("*").alias("row"), *extra_columns)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
