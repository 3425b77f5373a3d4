"""Streaming ingestion from the activity topic into the warehouse."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.columns import union_by_name, sum_columns
from tallyhouse.functions.reactions import LIKE, NEW_POST, REPOST, event_type_indicator
from tallyhouse.jobs.facts import (
    apply_load_increment,
    find_affected_hours,
    read_facts,
    update_hours,
)
from tallyhouse.jobs.loading import LoadResult, load_messages, stored_messages
from tallyhouse.operators.messages import parse_events
from tallyhouse.schemas import LONG, columns
from tallyhouse.session import cached, run_concurrently
from tallyhouse.sources.tables import AppendTable
from tallyhouse.sources.topic import read_topic_stream
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.job import StreamJob

DEFAULT_GROUP = "ingest"

_COUNTERS = ("likes", "reposts", "announcements", "posts", "ignored", "malformed")
_PROGRESS_SCHEMA = columns(
    msg_partition=LONG, next_offset=LONG, **dict.fromkeys(_COUNTERS, LONG)
)


class Ingest(StreamJob):
    """Validates messages, writes reactions and posts to the warehouse at ``folder``, and quarantines rejected messages.

    Bad messages never fail the job, and nothing is buffered in memory between batches. Each consumer ``group`` has its
    own checkpoint and totals. A new group starts at the earliest offsets and skips messages already in the warehouse.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str | None = None,
        group: str = DEFAULT_GROUP,
    ):
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", group):
            raise ValueError(
                f"A group is named with letters, digits, dots, hyphens and underscores, unlike {group!r}."
            )
        super().__init__(spark, folder, interval)
        self.group = group
        self.warehouse = Warehouse(spark, folder)
        self.progress = AppendTable(
            spark, f"{folder}/{group}_progress", _PROGRESS_SCHEMA
        )

    def start(self, source_df: DataFrame) -> list[StreamingQuery]:
        return [
            self._for_each_batch(self.group, parse_events(source_df), self.store_batch)
        ]

    def store_batch(self, parsed_df: DataFrame, load_id: str) -> None:
        """Write one micro-batch to the warehouse and publish the updated running totals."""
        with cached(parsed_df):
            load_result = load_messages(self.warehouse, parsed_df, load_id)
            run_concurrently(
                self.spark,
                lambda: self._publish_progress(parsed_df, load_result.added, load_id),
                lambda: self._follow_up(parsed_df, load_result, load_id),
            )

    def _follow_up(
        self, parsed_df: DataFrame, load_result: LoadResult, load_id: str
    ) -> None:
        """Hook for subclasses to refresh derived tables after a load. No-op by default."""

    def _publish_progress(
        self, parsed_df: DataFrame, added_df: DataFrame, load_id: str
    ) -> None:
        next_offsets = parsed_df.selectExpr(
            "msg_partition", "msg_offset + 1 AS next_offset"
        )
        counters = added_df.select(
            "msg_partition",
            event_type_indicator(LIKE).alias("likes"),
            event_type_indicator(REPOST).alias("reposts"),
            event_type_indicator(NEW_POST).alias("announcements"),
            expr("int(status = 'ignored') AS ignored"),
            expr("int(status = 'rejected') AS malformed"),
        )
        new_posts = self.warehouse.dm_posts.read_load(load_id).selectExpr(
            "msg_partition", "1 AS posts"
        )
        superseded_posts = self.warehouse.displaced_posts.read_load(load_id).selectExpr(
            "msg_partition", "-1 AS posts"
        )
        totals = (
            union_by_name(
                [
                    next_offsets,
                    counters,
                    new_posts,
                    superseded_posts,
                    self.progress.read_latest_load(),
                ]
            )
            .groupBy("msg_partition")
            .agg(F.max("next_offset").alias("next_offset"), *sum_columns(*_COUNTERS))
        )
        self.progress.append(totals, load_id)

    def result(self) -> DataFrame:
        """Return the non-quarantined rows ingested from the topic, with their source message and ``target`` table."""
        return (
            stored_messages(self.warehouse)
            .filter("target != 'quarantine'")
            .drop("reason")
        )

    def running_totals(self) -> DataFrame:
        """Return one row of counts for all consumed messages, excluding those that were already in the warehouse."""
        return (
            self.progress.read_latest_load()
            .agg(*sum_columns(*_COUNTERS))
            .selectExpr(
                "likes",
                "reposts",
                "posts",
                "likes + reposts + posts AS accepted",
                "announcements - posts AS repeated_posts",
                "ignored",
                "malformed",
            )
        )

    def stored_by_partition(self) -> DataFrame:
        """Return each table's row count and the next offset to consume, per topic partition."""
        tables = {
            "reactions": self.warehouse.raw_events.read(),
            "posts": self.warehouse.posts(),
            "quarantined": self.warehouse.quarantine.read(),
        }
        indicators = [
            df.select("msg_partition", lit(1).alias(name))
            for name, df in tables.items()
        ]
        return (
            union_by_name(
                [
                    *indicators,
                    self.progress.read_latest_load().select(
                        "msg_partition", "next_offset"
                    ),
                ]
            )
            .filter("msg_partition IS NOT NULL")
            .groupBy("msg_partition")
            .agg(*sum_columns(*tables), F.max("next_offset").alias("next_offset"))
        )


class IngestWithFacts(Ingest):
    """Ingests messages and refreshes the fact tables and leaderboards after each micro-batch.

    Late events are never dropped, and a post that arrives after its reactions credits its author in the hours of those
    reactions. If the warehouse already contains data, its facts must be up to date before the first run.

    New batches are applied incrementally. If a batch may have been partially applied or supersedes an existing post,
    the affected hours are recomputed instead, which is idempotent.
    """

    def _follow_up(
        self, parsed_df: DataFrame, load_result: LoadResult, load_id: str
    ) -> None:
        if load_result.beyond and not self.warehouse.displaced_posts.has_load(load_id):
            apply_load_increment(self.warehouse, load_id)
        else:
            update_hours(self.warehouse, find_affected_hours(self.warehouse, parsed_df))

    def result(self) -> DataFrame:
        """Return the rows of both fact tables."""
        return read_facts(self.warehouse)


def backfill(
    spark: SparkSession,
    source: str,
    warehouse_dir: str,
    group: str,
    settings: Mapping[str, str] | None = None,
) -> None:
    """Consume all available messages as consumer ``group`` and store those missing from the warehouse."""
    Ingest(spark, warehouse_dir, group=group).run(
        read_topic_stream(spark, source, group=group, settings=settings)
    )
