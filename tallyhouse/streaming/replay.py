"""Replay archived messages or lines through a streaming job in multiple micro-batches."""

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyhouse.operators.messages import ARRIVAL_ORDER
from tallyhouse.session import compute_num_partitions, get_run_dir, run_concurrently
from tallyhouse.sources.files import (
    set_mtimes_in_name_order,
    scratch_folder,
    size_in_bytes,
)
from tallyhouse.sources.snapshot import read_for_parsing, read_table, table_path
from tallyhouse.sources.text_files import text_stream, write_lines
from tallyhouse.sources.topic import read_topic_stream
from tallyhouse.streaming.job import StreamJob

BATCHES = 2
_MAX_BYTES_PER_BATCH = 2**36
_MAX_BYTES_PER_FILE = 2**27
_MIN_BYTES_PER_CORE = 2**18


class Replay(NamedTuple):
    """A message stream and the number of micro-batches it produces."""

    messages: DataFrame
    batches: int


def _split_by_range(
    spark: SparkSession, data_dir: str, table: str, order: Column, num_splits: int
) -> list[DataFrame]:
    """Split a snapshot table into up to ``num_splits`` equal-width ranges of the integer column ``order``."""
    bounds = read_table(spark, data_dir, table).agg(F.min(order), F.max(order)).first()
    min_value, max_value = (bound or 0 for bound in bounds)
    split_points = [
        min_value + (max_value - min_value + 1) * i // num_splits
        for i in range(num_splits + 1)
    ]
    df = read_for_parsing(spark, data_dir, table)
    return [
        df.filter(order.between(start, end - 1))
        for start, end in pairwise(split_points)
        if start < end
    ]


@contextmanager
def archived_topic(
    spark: SparkSession, data_dir: str, batches: int = BATCHES
) -> Iterator[Replay]:
    """Stream the snapshot's messages in arrival order, in at least ``batches`` micro-batches given enough messages.

    Messages are range-partitioned by broker time, partition and offset, so the split is unaffected by timestamp ties
    or the archive's file layout.
    """
    archive = read_table(spark, data_dir, "topic_messages")
    num_bytes = size_in_bytes(spark, table_path(data_dir, "topic_messages"))
    batches = max(batches, math.ceil(num_bytes / _MAX_BYTES_PER_BATCH))
    num_parts = batches * compute_num_partitions(
        spark, num_bytes // batches, _MAX_BYTES_PER_FILE, _MIN_BYTES_PER_CORE
    )
    with scratch_folder(spark, get_run_dir(spark), "inbox") as input_dir:
        archive.repartitionByRange(num_parts, *ARRIVAL_ORDER).write.mode(
            "append"
        ).option("compression", "zstd").parquet(input_dir)
        num_files = set_mtimes_in_name_order(spark, f"{input_dir}/part-*")
        files_per_batch = max(num_files // batches, 1)
        yield Replay(
            read_topic_stream(spark, input_dir, files_per_batch),
            math.ceil(num_files / files_per_batch),
        )


def replay_topic(
    job: StreamJob,
    data_dir: str,
    setup_fn: Callable[[], None] = lambda: None,
    batches: int = BATCHES,
) -> DataFrame:
    """Run a job over the snapshot's messages and return its result. ``setup_fn`` runs while the messages are staged."""
    with ExitStack() as stack:
        stage_messages = partial(
            stack.enter_context, archived_topic(job.spark, data_dir, batches)
        )
        replay, _ = run_concurrently(job.spark, stage_messages, setup_fn)
        job.run(replay.messages)
    return job.result()


def replay_lines(
    job: StreamJob, data_dir: str, table: str, deliveries: int = BATCHES
) -> DataFrame:
    """Write archived lines to text files in chunks, restart the job for each chunk, and return its result."""
    with scratch_folder(job.spark, get_run_dir(job.spark), "inbox") as input_dir:
        for chunk in _split_by_range(
            job.spark, data_dir, table, col("line_id"), deliveries
        ):
            write_lines(chunk, input_dir)
            job.run(text_stream(job.spark, input_dir))
    return job.result()
