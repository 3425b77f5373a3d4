"""Date and time helpers for UTC values stored as ``timestamp_ntz``.

``date_trunc`` and casts through ``timestamp`` use the session time zone and shift values that fall in a
daylight saving transition, so this module avoids them.
"""

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    day,
    expr,
    hour,
    length,
    lit,
    make_timestamp_ntz,
    month,
    regexp_extract,
    substring,
    try_multiply,
    try_subtract,
    when,
    year,
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
EPOCH = datetime(1970, 1, 1)

# np.datetime64 supports dates before year 1, which is needed for windows around the earliest valid event.
TimestampLike = datetime | np.datetime64

_MAX_COMPARED_RANGES = 8

# YYYY-MM-DD[(T|space)HH:MM[:SS[.fraction]][Z|(+|-)HH:MM]]. Group 1 captures everything before the UTC offset.
_CLOCK = r"(?:[01]\d|2[0-3]):[0-5]\d"
_ISO_TIME = rf"\A((?!0000)\d{{4}}-\d\d-\d\d(?:\z|[T ]{_CLOCK}(?::[0-5]\d(?:\.\d+)?)?))(?:Z|[+-]{_CLOCK})?\z"


def _time_sql(timestamp: TimestampLike) -> str:
    return f"TIMESTAMP_NTZ'{np.datetime64(timestamp, 'us')}'"


def time_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. ``F.lit`` would interpret the value in the system time zone."""
    return expr(_time_sql(timestamp))


def start_of_hour(timestamp: datetime) -> datetime:
    """Truncate ``timestamp`` to the UTC hour. Naive datetimes are treated as UTC."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return timestamp.replace(minute=0, second=0, microsecond=0)


def hour_bucket(time: Column | str) -> Column:
    """Truncate ``time`` to the hour."""
    zero = lit(0)
    return make_timestamp_ntz(
        year(time), month(time), day(time), hour(time), zero, zero
    )


def day_bucket(time: Column) -> Column:
    """Truncate ``time`` to the day."""
    return time.cast("date").cast("timestamp_ntz")


def period_index(time: Column, period: timedelta) -> Column:
    """Return the number of whole periods from the start of year 1 to ``time``."""
    return call_function("div", time - time_literal(datetime.min), lit(period))


def to_distinct_hours(timestamps: Iterable[TimestampLike]) -> np.ndarray:
    """Truncate timestamps to the UTC hour and return the sorted distinct values."""
    naive = [start_of_hour(ts) if isinstance(ts, datetime) else ts for ts in timestamps]
    return np.unique(np.array(naive, "datetime64[h]"))


def distinct_hours(df: DataFrame, column: str = "hour_start") -> list[np.datetime64]:
    """Collect a timestamp column's sorted distinct hours. The driver receives under 9,000 rows per year of data."""
    epoch_hours = (
        df.select(timestamp_to_epoch(hour_bucket(column), HOUR)).distinct().collect()
    )
    return sorted(np.datetime64(epoch_hour, "h") for (epoch_hour,) in epoch_hours)


def _hour_range_sql(
    column: str, first_hour: TimestampLike, last_hour: TimestampLike
) -> str:
    return f"`{column}` >= {_time_sql(first_hour)} AND `{column}` < {_time_sql(last_hour)} + INTERVAL 1 HOUR"


def within_hours(column: str, timestamps: Iterable[TimestampLike]) -> Column:
    """Check whether ``column`` falls in the same hour as any of the timestamps (start inclusive, end exclusive).

    A few contiguous hour ranges become range predicates, which are pushed down to Parquet and JDBC scans. Many would
    cost more to plan and evaluate than they save, so they are replaced by one overall range and an ``IN`` lookup.
    """
    hours = to_distinct_hours(timestamps)
    if not len(hours):
        return lit(False)
    offsets = (hours - hours[0]).astype(int)
    ranges = np.split(hours, np.flatnonzero(np.diff(offsets) > 1) + 1)
    if len(ranges) <= _MAX_COMPARED_RANGES:
        return expr(
            " OR ".join(
                _hour_range_sql(column, hour_range[0], hour_range[-1])
                for hour_range in ranges
            )
        )
    in_predicate = f"(`{column}` - {_time_sql(hours[0])}) div INTERVAL 1 HOUR IN ({', '.join(map(str, offsets))})"
    return expr(f"{_hour_range_sql(column, hours[0], hours[-1])} AND {in_predicate}")


def epoch_to_timestamp(epoch_value: Column, unit: timedelta = SECOND) -> Column:
    """Convert a Unix epoch value in the given unit to a timestamp. Return null if it is out of range."""
    return time_literal(EPOCH) + try_multiply(lit(unit), epoch_value)


def timestamp_to_epoch(time: Column, unit: timedelta = SECOND) -> Column:
    """Convert ``time`` to whole units since the Unix epoch, negative before 1970."""
    return call_function("div", time - time_literal(EPOCH), lit(unit))


def abs_time_diff(left: Column, right: Column) -> Column:
    """Return the absolute difference of two epoch values, or null if either is null or the result overflows."""
    return when(left >= right, try_subtract(left, right)).otherwise(
        try_subtract(right, left)
    )


def parse_event_time(text: Column, fallback: Column) -> Column:
    """Parse an ISO-8601 string into a UTC timestamp, truncated to microseconds.

    Return ``fallback`` for null or empty input, and null if it is not a valid timestamp in the years 1 to 9999.
    """
    local_time = regexp_extract(text, _ISO_TIME, 1).try_cast("timestamp_ntz")
    sign = substring(text, -6, 1)
    offset = substring(text, -5, 2).try_cast("int") * 60 + substring(
        text, -2, 2
    ).try_cast("int")
    has_time = length(text) > len("YYYY-MM-DD")
    utc_offset_minutes = (
        when(sign == "+", offset).when((sign == "-") & has_time, -offset).otherwise(0)
    )
    return when(text.isNull() | (text == ""), fallback).otherwise(
        local_time - lit(MINUTE) * utc_offset_minutes
    )
