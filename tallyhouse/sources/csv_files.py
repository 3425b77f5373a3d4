"""Readers for ratings and tags CSV files, which have a header row and one record per line."""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    get,
    inline,
    is_valid_utf8,
    lit,
    raise_error,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tallyhouse import schemas
from tallyhouse.functions.columns import with_computed_once
from tallyhouse.functions.csv_fields import (
    parse_field_values,
    is_plain_number,
    split_fields,
    try_cast_value,
    unquote_field,
)
from tallyhouse.sources.files import follow_files
from tallyhouse.sources.headed_csv import HeadedCsv
from tallyhouse.sources.text_files import read_lines_with_position, read_lines


@dataclass(frozen=True)
class CsvLayout:
    """The name, expected header line and schema of a CSV source."""

    name: str
    header: str
    schema: StructType


RATINGS_CSV = CsvLayout(
    "ratings", "userId,movieId,rating,timestamp", schemas.MOVIE_RATINGS
)
TAGS_CSV = CsvLayout("tags", "userId,movieId,tag,timestamp", schemas.MOVIE_TAGS)


def _parse_raw_records(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Split lines into string fields, skipping headers and empty lines. ``complete`` flags well-formed lines."""
    line = col("line_text")
    column_names = layout.schema.names
    split_df = with_computed_once(
        lines_df.filter(~line.isin("", layout.header)), fields=split_fields(line)
    )
    return split_df.select(
        line,
        (size("fields").eqNullSafe(len(column_names)) & is_valid_utf8(line)).alias(
            "complete"
        ),
        *[
            unquote_field(get("fields", index)).alias(name)
            for index, name in enumerate(column_names)
        ],
    )


def parse_csv(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse the ``line_text`` column of a batch or streaming DataFrame into one row per record.

    Valid lines populate the layout's columns, with null for empty fields. Malformed lines populate only ``bad_line``.
    """
    column_names = layout.schema.names
    record = struct(
        *[
            try_cast_value(col(field.name), field.dataType).alias(field.name)
            for field in layout.schema
        ]
    )
    typed_df = with_computed_once(_parse_raw_records(lines_df, layout), record=record)
    cast_checks = [
        col(name).isNull() | col(f"record.{name}").isNotNull() for name in column_names
    ]
    is_valid = col("good")
    return typed_df.withColumn(
        "good", reduce(and_, cast_checks, col("complete"))
    ).select(
        *[when(is_valid, col(f"record.{name}")).alias(name) for name in column_names],
        when(~is_valid, col("line_text")).alias("bad_line"),
    )


def _is_reordered_header(line: Column, layout: CsvLayout) -> Column:
    names = layout.header.split(",")
    fields = parse_field_values(line)
    return (
        line.contains(names[0])
        & (sort_array(fields) == lit(sorted(names)))
        & (fields != lit(names))
    )


def _validate_header_order(spark: SparkSession, path: str, layout: CsvLayout) -> None:
    """Raise if a file's header reorders the layout's columns, since values would be read into the wrong columns."""
    is_reordered = _is_reordered_header(col("line_text"), layout)
    first_splits = (
        read_lines_with_position(spark, path)
        .filter("split = 0 AND line_text != ''")
        .groupBy("file")
    )
    has_reordered_header = (
        F.min("place") == F.min(when(is_reordered, col("place")))
    ).alias("refused")
    if invalid := first_splits.agg(has_reordered_header).filter("refused").first():
        raise ValueError(
            f"{invalid.file} does not have its columns in the order {layout.header}. Read it by header."
        )


def csv_scan(
    spark: SparkSession, path: str, layout: CsvLayout | None = None
) -> DataFrame:
    """Read the CSV file, directory or glob at ``path`` into the format returned by ``parse_csv``.

    Without a layout, column names come from the headers and types are inferred from the data (see ``HeadedCsv``).
    """
    if layout is None:
        parsed_csv = HeadedCsv.read(spark, path)
        return parsed_csv.lines.select(*parsed_csv.columns(), "bad_line")
    _validate_header_order(spark, path, layout)
    return parse_csv(read_lines(spark, path), layout)


def csv_line_stream(
    spark: SparkSession,
    folder: str,
    layout: CsvLayout,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and new CSV files in ``folder`` as one ``line_text`` row per line.

    A header that reorders the layout's columns fails the micro-batch before anything is committed, since values would
    be read into the wrong columns. Once the file is fixed in place, the job resumes from that batch.
    """
    line = col("value")
    error_msg = concat(
        "_metadata.file_path",
        lit(f" does not have its columns in the order {layout.header}."),
    )
    checked = when(
        _is_reordered_header(line, layout), raise_error(error_msg)
    ).otherwise(line)
    return with_computed_once(
        follow_files(spark, files_per_batch).text(folder), line_text=checked
    ).select("line_text")


def filter_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed records, without the ``bad_line`` column."""
    return parsed_df.filter(col("bad_line").isNull()).drop("bad_line")


def damaged_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the ``bad_line`` of each malformed record."""
    return parsed_df.select("bad_line").dropna()


def infer_types(lines_df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Infer the narrowest type for each header column and count its values by type.

    The counts reveal when only a few malformed lines prevent a column from being inferred as numeric.
    """
    profiles = []
    for header_name, column_name in zip(
        layout.header.split(","), layout.schema.names, strict=True
    ):
        value = col(column_name)
        integer_count = count(try_cast_value(value, schemas.LONG))
        numeric_count = count_if(is_plain_number(value))
        profiles.append(
            struct(
                lit(header_name).alias("column_name"),
                count_if(value.isNull()).alias("empty_values"),
                integer_count.alias("integer_values"),
                (numeric_count - integer_count).alias("decimal_values"),
                (count(value) - numeric_count).alias("other_values"),
            )
        )
    inferred_type = (
        when(col("other_values") > 0, "string")
        .when(col("decimal_values") > 0, "double")
        .when(col("integer_values") > 0, "bigint")
        .otherwise("string")
    )
    return (
        _parse_raw_records(lines_df, layout)
        .filter("complete")
        .agg(array(*profiles).alias("profiles"))
        .select(lit(layout.name).alias("source"), inline("profiles"))
        .withColumn("inferred_type", inferred_type)
    )
