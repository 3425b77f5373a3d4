"""Readers for the activity topic, from either a Kafka broker or a Parquet archive.

A source is ``kafka://host:port[,host:port]/topic`` or the archive path. Kafka requires Spark's connector package.
Extra ``settings``, such as ``kafka.security.protocol`` or ``endingOffsets``, are passed through as reader options.
"""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from tallyhouse.functions.times import MICROSECOND, epoch_to_timestamp
from tallyhouse.schemas import TOPIC_MESSAGES
from tallyhouse.sources.files import follow_files, is_file

_KAFKA_SCHEME = "kafka://"


def kafka_options(
    source: str, batch_size: int | None = None, group: str | None = None
) -> dict[str, str]:
    """Build reader options for a ``kafka://`` source, starting at the earliest offsets unless a checkpoint exists."""
    servers, _, topic = source.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not topic:
        raise ValueError(f"Expected kafka://host:port/topic, not {source!r}.")
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    optional = {"maxOffsetsPerTrigger": batch_size, "kafka.group.id": group}
    return options | {name: str(value) for name, value in optional.items() if value}


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the topic message schema."""
    return records_df.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("long").alias("msg_partition"),
        "topic",
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        epoch_to_timestamp(unix_micros("timestamp"), MICROSECOND).alias("broker_time"),
    )


def read_topic(
    spark: SparkSession, source: str, settings: Mapping[str, str] | None = None
) -> DataFrame:
    """Read all messages currently in the source as a batch DataFrame."""
    if source.startswith(_KAFKA_SCHEME):
        reader = spark.read.format("kafka").options(**kafka_options(source))
        return from_kafka_records(reader.options(**settings or {}).load())
    return spark.read.schema(TOPIC_MESSAGES).options(**settings or {}).parquet(source)


def read_topic_stream(
    spark: SparkSession,
    source: str,
    batch_size: int | None = None,
    group: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the source as a stream, with at most ``batch_size`` Kafka messages or archive files per micro-batch."""
    if source.startswith(_KAFKA_SCHEME):
        reader = spark.readStream.format("kafka").options(
            **kafka_options(source, batch_size, group)
        )
        return from_kafka_records(reader.options(**settings or {}).load())
    reader = (
        follow_files(spark, batch_size).schema(TOPIC_MESSAGES).options(**settings or {})
    )
    # Spark can only stream from a directory or glob, so wrap a single file name in braces to make it a glob.
    return reader.parquet(
        re.sub(r"[^/]+$", r"{\g<0>}", source) if is_file(spark, source) else source
    )
