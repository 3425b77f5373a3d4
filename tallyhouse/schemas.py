"""Schemas of the input and warehouse tables. All timestamps are UTC, stored without a time zone."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BYTES = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()

# Maximum lengths, in characters, of the user ids, post ids and event types stored in the warehouse.
MAX_ID_LENGTH = 21
MAX_TYPE_LENGTH = 10


def columns(*base_schemas: StructType, **field_types: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by those in ``field_types``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in field_types.items()]
    )


TOPIC_MESSAGES = columns(
    msg_offset=LONG,
    msg_partition=LONG,
    topic=TEXT,
    msg_key=BYTES,
    msg_value=BYTES,
    broker_time=TIME,
)
REACTIONS = columns(
    msg_partition=LONG,
    msg_offset=LONG,
    event_type=TEXT,
    user_id=TEXT,
    post_id=TEXT,
    created_at=TIME,
)
RAW_EVENTS = columns(
    event_id=LONG, event_type=TEXT, user_id=TEXT, post_id=TEXT, created_at=TIME
)
DM_POSTS = columns(post_id=TEXT, author_id=TEXT, created_at=TIME)
HOURLY_POST_STATS = columns(
    hour_start=TIME, post_id=TEXT, likes_count=LONG, reposts_count=LONG
)
HOURLY_USER_STATS = columns(
    hour_start=TIME,
    user_id=TEXT,
    likes_given=LONG,
    likes_received=LONG,
    reposts_made=LONG,
    reposts_received=LONG,
    engagement_score=LONG,
)
HOURLY_LEADERBOARDS = columns(
    hour_start=TIME, metric=TEXT, place=INT, user_id=TEXT, metric_value=LONG
)

MOVIE_RATINGS = columns(user_id=LONG, movie_id=LONG, rating=DOUBLE, rating_ts=LONG)
MOVIE_TAGS = columns(user_id=LONG, movie_id=LONG, tag=TEXT, tag_ts=LONG)
MOVIES = columns(movie_id=LONG, title=TEXT, genres=TEXT)
STOP_WORDS = columns(word=TEXT)

NUMBERED_LINES = columns(line_id=LONG, line_text=TEXT)
DOCUMENTS = columns(doc_id=LONG, text=TEXT, lang=TEXT)
WORD_COUNTS = columns(word=TEXT, occurrences=LONG)
