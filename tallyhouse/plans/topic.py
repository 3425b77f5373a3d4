"""Queries that inspect pending topic messages without loading them."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import audits, claims, constraints, messages
from tallyhouse.operators.messages import EVENT_COLUMNS, POSITION_COLUMNS
from tallyhouse.session import materialize
from tallyhouse.sources.snapshot import read_for_parsing, read_table, read_tables


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages.parse_events(read_for_parsing(spark, data_dir, "topic_messages"))


def topic_peek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 messages with their keys and values decoded as text."""
    return messages.peek_topic(read_table(spark, data_dir, "topic_messages"))


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's routing status with its parsed event or rejection reason."""
    return _parsed(spark, data_dir).select(
        *POSITION_COLUMNS, "status", "reason", *EVENT_COLUMNS
    )


def route_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages routed to the event table."""
    return messages.route_reactions(_parsed(spark, data_dir))


def route_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages routed to the post table, including duplicate posts."""
    return messages.route_posts(_parsed(spark, data_dir)).drop("msg_value")


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending messages' violations of the warehouse's not-null, length and primary key constraints."""
    pending = read_for_parsing(spark, data_dir, "topic_messages")
    return constraints.check_pending_messages(
        pending, read_table(spark, data_dir, "dm_posts")
    )


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's backlog, offset gaps, and malformed and out-of-order messages."""
    return messages.compute_partition_health(_parsed(spark, data_dir))


def stale_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours whose facts would need recomputing after loading the pending messages."""
    events, posts = read_tables(spark, data_dir, "raw_events", "dm_posts")
    parsed = materialize(_parsed(spark, data_dir).drop("msg_value"))
    new_posts = claims.get_new_posts(messages.route_posts(parsed), posts)
    return audits.find_stale_hours(
        events, posts, messages.route_reactions(parsed), new_posts
    )
