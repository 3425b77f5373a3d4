"""Metric formatting for text reports."""

from pyspark.sql import Column
from pyspark.sql.functions import bround, call_function, coalesce, concat, lit


def format_metric(
    key: str, value: Column, scale: int = 0, zero_pad: bool = False
) -> Column:
    """Format ``key:value`` in fixed-point notation, rounded half to even at ``scale`` decimal places.

    Null gives ``key:null``. Unless ``zero_pad`` is set, trailing zeros are trimmed down to one decimal place.
    """
    fraction_pattern = "0" * scale if zero_pad else "0".ljust(scale, "#")
    pattern = f"0.{fraction_pattern}" if scale else "0"
    formatted = call_function("format_number", bround(value, scale), lit(pattern))
    return concat(lit(f"{key}:"), coalesce(formatted, lit("null")))
