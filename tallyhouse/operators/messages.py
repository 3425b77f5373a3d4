"""Decoding, validation and routing of messages from the activity topic."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    greatest,
    length,
    lit,
    when,
)

from tallyhouse.functions.columns import with_computed_once
from tallyhouse.functions.reactions import NEW_POST, is_reaction
from tallyhouse.functions.strict_json import (
    json_string,
    json_string_or_integer,
    with_json_fields,
)
from tallyhouse.functions.text import decode_utf8
from tallyhouse.functions.times import (
    MICROSECOND,
    parse_event_time,
    period_index,
    time_literal,
)
from tallyhouse.operators.ranking import preceding_rows_window
from tallyhouse.schemas import MAX_ID_LENGTH
from tallyhouse.session import materialize

# The unique key of a message, and the sort key that defines arrival order.
POSITION_COLUMNS = ("msg_partition", "msg_offset")
ARRIVAL_ORDER = ("broker_time", *POSITION_COLUMNS)

REQUIRED_FIELDS = ("event_type", "user_id", "post_id")
EVENT_COLUMNS = (*REQUIRED_FIELDS, "created_at")


def peek_topic(messages: DataFrame, n: int = 100) -> DataFrame:
    """Return the first ``n`` messages by position, even if malformed, decoding keys and values that are valid UTF-8.

    The cutoff is computed from partitions and offsets alone, so the scan can skip the payloads beyond it.
    """
    partition, offset = max(
        messages.select(*POSITION_COLUMNS).orderBy(*POSITION_COLUMNS).take(n),
        default=(0, 0),
    )
    return (
        messages.filter(
            f"msg_partition < {partition} OR msg_partition = {partition} AND msg_offset <= {offset}"
        )
        .orderBy(*POSITION_COLUMNS)
        .limit(n)
        .select(
            *POSITION_COLUMNS,
            decode_utf8(col("msg_key")).alias("key_text"),
            decode_utf8(col("msg_value")).alias("value_text"),
        )
    )


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Decode JSON payloads, adding ``is_object`` and the event columns, which are null where no value is usable."""
    decoded = with_json_fields(
        messages, decode_utf8(col("msg_value")), [*REQUIRED_FIELDS, "timestamp"]
    )
    raw_timestamp = col("json.timestamp")
    time_text = col("time_text")
    fields = {
        name: json_string_or_integer(col(f"json.{name}")) for name in REQUIRED_FIELDS
    }
    created_at = when(
        raw_timestamp.isNull() | time_text.isNotNull(),
        parse_event_time(time_text, col("broker_time")),
    )
    decoded = decoded.withColumn("time_text", json_string(raw_timestamp))
    return with_computed_once(decoded, **fields, created_at=created_at).drop(
        "json", "time_text"
    )


def parse_events(messages: DataFrame) -> DataFrame:
    """Parse and validate a batch or stream of messages, without shuffling or raising on bad payloads.

    ``status`` is 'post', 'reaction', 'ignored' for other event types, or 'rejected'. Rejected messages have null
    event columns, and ``reason`` names the first failed check:

    - 'bad_json': the payload is not valid UTF-8 containing exactly one strict JSON object;
    - 'bad_field': a required field is missing, or neither a string nor an integer;
    - 'long_id': an id exceeds the warehouse's length limit;
    - 'bad_time': the timestamp is not valid ISO-8601. A missing timestamp defaults to the broker time.

    ``msg_value`` is kept only for messages that may be quarantined: posts and rejected messages.
    """
    has_missing_field = (
        col("event_type").isNull() | col("user_id").isNull() | col("post_id").isNull()
    )
    has_valid_time = col("created_at").between(
        time_literal(datetime.min), time_literal(datetime.max)
    )
    reason = (
        when(~col("is_object"), "bad_json")
        .when(has_missing_field, "bad_field")
        .when(greatest(length("user_id"), length("post_id")) > MAX_ID_LENGTH, "long_id")
        .when(~has_valid_time.eqNullSafe(True), "bad_time")
    )
    is_valid = col("reason").isNull()
    status = (
        when(~is_valid, "rejected")
        .when(col("event_type") == NEW_POST, "post")
        .when(is_reaction(), "reaction")
        .otherwise("ignored")
    )
    return with_computed_once(decode_payloads(messages), reason=reason).select(
        *ARRIVAL_ORDER,
        when(status.isin("post", "rejected"), col("msg_value")).alias("msg_value"),
        status.alias("status"),
        "reason",
        *[when(is_valid, col(name)).alias(name) for name in EVENT_COLUMNS],
    )


def route_reactions(parsed: DataFrame) -> DataFrame:
    """Return valid likes and reposts. Duplicates are kept, since only partition and offset identify a message."""
    return parsed.filter("status = 'reaction'").select(*ARRIVAL_ORDER, *EVENT_COLUMNS)


def route_posts(parsed: DataFrame) -> DataFrame:
    """Return valid new-post messages, each of which is a user's claim to authorship of a post id."""
    post_messages = parsed.filter("status = 'post'").drop(
        "status", "reason", "event_type"
    )
    return post_messages.withColumnRenamed("user_id", "author_id")


def route_rejected(parsed: DataFrame) -> DataFrame:
    """Return malformed messages with their rejection reason and raw payload."""
    return parsed.filter("status = 'rejected'").select(
        *ARRIVAL_ORDER, "reason", "post_id", "msg_value"
    )


def compute_partition_health(
    parsed: DataFrame, offsets_per_bucket: int = 16_384
) -> DataFrame:
    """Compute message counts, offset gaps, malformed counts and event-time lateness per topic partition.

    The running maximum event time is computed within each offset bucket (``stretch``) and combined with the maxima
    of earlier buckets, so no task has to sort a whole partition.
    """
    event_times = materialize(
        parsed.select(
            *POSITION_COLUMNS,
            call_function("div", col("msg_offset"), lit(offsets_per_bucket)).alias(
                "stretch"
            ),
            period_index(col("created_at"), MICROSECOND).alias("micros"),
        )
    )

    def max_preceding_time(order_col: str, *partition_cols: str) -> Column:
        return F.max("micros").over(preceding_rows_window(partition_cols, order_col))

    prior_bucket_max = (
        event_times.groupBy("msg_partition", "stretch")
        .agg(F.max("micros").alias("micros"))
        .select(
            "msg_partition",
            "stretch",
            max_preceding_time("stretch", "msg_partition").alias("carried"),
        )
    )
    running_max = greatest(
        "carried", max_preceding_time("msg_offset", "msg_partition", "stretch")
    )
    return (
        event_times.join(prior_bucket_max, ["msg_partition", "stretch"])
        .withColumn("behind", running_max - col("micros"))
        .groupBy("msg_partition")
        .agg(
            count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            (F.max("msg_offset") - F.min("msg_offset") - count("*") + 1).alias(
                "missing_offsets"
            ),
            count_if(col("micros").isNull()).alias("malformed"),
            count_if(col("behind") > 0).alias("out_of_order"),
            greatest(F.max("behind"), lit(0)).alias("max_behind_micros"),
        )
    )
