"""Helpers for building small test inputs."""

import json
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.sources.tables import create_local_df


def at(time_of_day: str, day: int = 10) -> datetime:
    """Return a datetime for the given time and day in March 2024."""
    return datetime.fromisoformat(f"2024-03-{day:02d}T{time_of_day}")


def payload(
    event_type: object, user_id: object, post_id: object, time: object = None
) -> bytes:
    fields = {"event_type": event_type, "user_id": user_id, "post_id": post_id}
    timestamp_field = (
        {}
        if time is None
        else {"timestamp": time.isoformat() if isinstance(time, datetime) else time}
    )
    return json.dumps(fields | timestamp_field, ensure_ascii=False).encode()


def message(
    offset: int,
    value: bytes | None,
    arrived: datetime | None = None,
    partition: int = 0,
) -> tuple:
    return offset, partition, "activity", None, value, arrived or at("12:00")


def messages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, schemas.TOPIC_MESSAGES, rows)


def events(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build an events DataFrame from (type, user, post, time) tuples, assigning sequential IDs from 1."""
    return create_local_df(
        spark,
        schemas.RAW_EVENTS,
        [(event_id, *row) for event_id, row in enumerate(rows, 1)],
    )


def posts(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, schemas.DM_POSTS, rows)


def ratings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, schemas.MOVIE_RATINGS, rows)


def tags(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, schemas.MOVIE_TAGS, rows)


def lines(spark: SparkSession, texts: Iterable[str]) -> DataFrame:
    return create_local_df(spark, schemas.NUMBERED_LINES, enumerate(texts))


def stop_words(spark: SparkSession, *words: str) -> DataFrame:
    return create_local_df(spark, schemas.STOP_WORDS, [(word,) for word in words])
