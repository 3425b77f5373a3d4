"""CSV reader with schema inference: column names come from the headers and types are inferred from the data.

A directory named ``*.csv`` is treated as one file, with its part files read in name order. The first line of the first
file defines the columns. Every file must start with the same column names, in any order, or the whole file is rejected.
A repeated header, as in concatenated files, sets the field order for the lines after it. Empty lines are skipped.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    expr,
    first,
    last,
    lit,
    nullif,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType

from tallyhouse.functions.csv_fields import (
    parse_field_values,
    is_plain_number,
    try_cast_value,
)
from tallyhouse.operators.ranking import preceding_rows_window
from tallyhouse.schemas import DOUBLE, LONG, TEXT
from tallyhouse.session import materialize
from tallyhouse.sources.text_files import read_lines_with_position

_SPLIT_KEY = ["file", "split"]


def _value_at(position: int) -> Column:
    return nullif(col("values")[position], lit(""))


def _align_to_headers(lines_df: DataFrame, names: list[str]) -> DataFrame:
    """Return each data line with its ``values`` reordered to match ``names``, or the ``reason`` it was rejected.

    The active header is forward-filled within each split, falling back to the last header in the preceding splits,
    so no task has to sort an entire file.
    """
    expected_names = lit(names).cast("array<string>")
    fields = col("fields")
    positions = transform(
        expected_names, lambda name: array_position(fields, name).cast("int")
    )
    tagged_df = lines_df.withColumn(
        "header", when(sort_array(fields) == sort_array(expected_names), positions)
    )
    splits_df = tagged_df.groupBy(*_SPLIT_KEY).agg(
        expr(
            "min(place) <=> min(place) FILTER (WHERE header IS NOT NULL) AS opens_with_header"
        ),
        expr("max_by(header, place) FILTER (WHERE header IS NOT NULL) AS last_header"),
    )
    logical_file = regexp_replace("file", r"(?<=\.csv)/part-[^/]*$", "")
    split_headers_df = splits_df.withColumns(
        {"whole": logical_file, "order": struct(*_SPLIT_KEY)}
    ).select(
        *_SPLIT_KEY,
        first("opens_with_header")
        .over(Window.partitionBy("whole").orderBy("order"))
        .alias("accepted"),
        last("last_header", ignorenulls=True)
        .over(preceding_rows_window(["whole"], "order"))
        .alias("carried"),
    )
    active_header = coalesce(
        last("header", ignorenulls=True).over(
            preceding_rows_window(_SPLIT_KEY, "place")
        ),
        "carried",
    )
    reason = when(~col("accepted"), "refused_file").when(
        ~size(fields).eqNullSafe(len(names)), "damaged_line"
    )
    values = when(
        reason.isNull(),
        transform("in_force", lambda position: element_at(fields, position)),
    )
    return (
        tagged_df.join(split_headers_df, _SPLIT_KEY)
        .withColumn("in_force", active_header)
        .filter("header IS NULL OR NOT accepted")
        .select(
            values.alias("values"),
            reason.alias("reason"),
            "file",
            when(reason.isNotNull(), col("line_text")),
        )
        .toDF("values", "reason", "file", "bad_line")
    )


def _narrowest_type(
    non_null_count: int, numeric_count: int, integer_count: int
) -> DataType:
    if not non_null_count or numeric_count < non_null_count:
        return TEXT
    return LONG if integer_count == non_null_count else DOUBLE


@dataclass(frozen=True)
class HeadedCsv:
    """CSV lines aligned to their headers, with the ``schema`` inferred from all records."""

    schema: StructType
    lines: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "HeadedCsv":
        """Read a file, directory or glob. Reject all files if the first line is malformed or has duplicate names."""
        lines_df = read_lines_with_position(spark, path).filter("line_text != ''")
        lines_df = materialize(
            lines_df.withColumn("fields", parse_field_values(col("line_text")))
        )
        header = lines_df.orderBy(*_SPLIT_KEY, "place").first()
        names = (
            header.fields
            if header
            and header.fields
            and len(set(header.fields)) == len(header.fields)
            else []
        )
        aligned_df = materialize(_align_to_headers(lines_df, names))
        count_exprs = [
            array(
                count(value),
                count_if(is_plain_number(value)),
                count(try_cast_value(value, LONG)),
            )
            for value in map(_value_at, range(len(names)))
        ]
        types = (
            [
                _narrowest_type(*counts)
                for counts in aligned_df.agg(*count_exprs).first()
            ]
            if names
            else []
        )
        return cls(StructType(list(map(StructField, names, types))), aligned_df)

    def columns(self) -> list[Column]:
        """Return typed column expressions for ``lines``. Empty fields and all fields of rejected lines are null."""
        return [
            _value_at(index).cast(field.dataType).alias(field.name)
            for index, field in enumerate(self.schema)
        ]

    def records(self) -> DataFrame:
        """Return the valid records, cast to the inferred schema."""
        return self.lines.filter("reason IS NULL").select(self.columns())

    def set_aside(self) -> DataFrame:
        """Return ``file``, ``reason`` and ``bad_line`` for malformed lines and all lines of rejected files."""
        return self.lines.filter("reason IS NOT NULL").select(
            "file", "reason", "bad_line"
        )
