"""Engagement warehouse tables: events, posts, hourly facts and quarantined messages."""

import json
import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.schemas import BYTES, LONG, TEXT, TIME, columns
from tallyhouse.sources import files
from tallyhouse.sources.tables import AppendTable, Day, DayTable

# Lineage columns that identify a row's source message in the topic. They are null for imported rows.
_MESSAGE_POSITION = columns(msg_partition=LONG, msg_offset=LONG)
_MESSAGE_METADATA = columns(_MESSAGE_POSITION, broker_time=TIME)

STORED_EVENTS = columns(schemas.RAW_EVENTS, _MESSAGE_POSITION)
STORED_POSTS = columns(schemas.DM_POSTS, _MESSAGE_METADATA, msg_value=BYTES)
DISPLACED_POSTS = columns(schemas.DM_POSTS, _MESSAGE_POSITION)
QUARANTINE = columns(_MESSAGE_METADATA, reason=TEXT, post_id=TEXT, msg_value=BYTES)
USER_SKETCHES = columns(hour_start=TIME, reactions=LONG, users=BYTES)


@dataclass(frozen=True)
class OffsetStore:
    """Stores one offset per topic partition in versioned JSON files. The highest version is the current one."""

    spark: SparkSession
    path: str

    def latest(self) -> dict[int, int]:
        """Return the most recently saved offsets, or an empty dict if there are none."""
        filename = files.max_matching_name(self.spark, f"{self.path}/*.json")
        return (
            dict(json.loads(files.read_file(self.spark, f"{self.path}/{filename}")))
            if filename
            else {}
        )

    def note(self, offsets: dict[int, int]) -> None:
        """Atomically save ``offsets`` as a new version."""
        version = (
            int(
                (
                    files.max_matching_name(self.spark, f"{self.path}/*.json") or "0"
                ).removesuffix(".json")
            )
            + 1
        )
        temp_path = f"{self.path}/_draft-{uuid.uuid4().hex}"
        files.write_new_file(
            self.spark, temp_path, json.dumps(sorted(offsets.items())).encode()
        )
        files.publish(self.spark, temp_path, f"{self.path}/{version:010d}.json")


class Warehouse:
    """The warehouse tables under a root directory. Tables that have never been written read as empty.

    ``loaded_offsets`` tracks the highest offset per partition that any load has started writing. ``unclaimed_stats``
    duplicates the post facts of unknown posts, so the hours affected by a late-arriving post can be found without a
    full scan of the facts.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.raw_events = AppendTable(
            spark, f"{root}/raw_events", STORED_EVENTS, "created_at"
        )
        self.dm_posts = AppendTable(
            spark, f"{root}/dm_posts", STORED_POSTS, "created_at"
        )
        self.displaced_posts = AppendTable(
            spark, f"{root}/displaced_posts", DISPLACED_POSTS, "created_at"
        )
        self.quarantine = AppendTable(spark, f"{root}/quarantine", QUARANTINE)
        self.loaded_offsets = OffsetStore(spark, f"{root}/loaded_offsets")
        self.post_stats = DayTable(
            spark,
            f"{root}/f_hourly_post_stats",
            schemas.HOURLY_POST_STATS,
            ("hour_start", "post_id"),
        )
        self.unclaimed_stats = DayTable(
            spark,
            f"{root}/unclaimed_stats",
            self.post_stats.schema,
            self.post_stats.key,
        )
        self.user_stats = DayTable(
            spark,
            f"{root}/f_hourly_user_stats",
            schemas.HOURLY_USER_STATS,
            ("hour_start", "user_id"),
        )
        self.leaderboards = DayTable(
            spark,
            f"{root}/hourly_leaderboards",
            schemas.HOURLY_LEADERBOARDS,
            ("hour_start", "metric", "place"),
        )
        self.user_sketches = DayTable(
            spark, f"{root}/hourly_user_sketches", USER_SKETCHES, ("hour_start",)
        )

    def posts(
        self, days: Collection[Day] | None = None, without: str | None = None
    ) -> DataFrame:
        """Return one row per post ID, optionally filtered to ``days`` or excluding the load ID ``without``.

        Topic partitions are consumed at different rates, so a post's earliest new-post event can be loaded after
        a later one. The superseded row is then recorded in ``displaced_posts`` and excluded here.
        """
        df = self.dm_posts.read(days, without).drop("msg_value")
        if not self.displaced_posts.load_count():
            return df
        return df.join(
            self.displaced_posts.read(days, without),
            ["post_id", *_MESSAGE_POSITION.names],
            "left_anti",
        )
