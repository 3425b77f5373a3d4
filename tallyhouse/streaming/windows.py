"""Streaming event-time counts, rankings and sessions over the topic. Late reactions are never dropped."""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, desc, lit, when, window
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.functions.columns import sum_columns
from tallyhouse.functions.reactions import engagement_score, reaction_counts
from tallyhouse.functions.times import HOUR, distinct_hours
from tallyhouse.operators.hourly import (
    hour_start,
    hourly_actions_given,
    hourly_post_stats,
)
from tallyhouse.operators.leaderboards import LEADERBOARD_SIZE, most_liked_posts
from tallyhouse.operators.messages import parse_events, route_reactions
from tallyhouse.operators.ranking import top_per_group
from tallyhouse.operators.trends import (
    SESSION_GAP,
    merge_sessions,
    build_session_fragments,
)
from tallyhouse.schemas import (
    HOURLY_POST_STATS,
    INT,
    LONG,
    REACTIONS,
    TEXT,
    TIME,
    columns,
)
from tallyhouse.session import cached, run_concurrently
from tallyhouse.sources.changelog import ChangeLog
from tallyhouse.sources.tables import AppendTable, DayTable
from tallyhouse.streaming.job import StreamJob


class PostWindows(StreamJob):
    """Counts likes and reposts per post and hour in Spark's state store. Each micro-batch publishes the updated counts.

    State is never evicted, so late reactions are always counted. Use ``ClosedHours`` for finalized hourly counts.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        super().__init__(spark, folder, interval)
        self.counts = ChangeLog(
            spark, f"{folder}/counts", HOURLY_POST_STATS, ["hour_start", "post_id"]
        )

    def start(self, source_df: DataFrame) -> list[StreamingQuery]:
        counts = hourly_post_stats(route_reactions(parse_events(source_df)))
        return [self._publish_changes("counts", counts, self.counts)]

    def result(self) -> DataFrame:
        return self.counts.read()


class _PersistedRollup(StreamJob):
    """Base class for jobs that persist state in day-partitioned tables, so memory use does not grow with history.

    Each micro-batch appends its partial aggregates. The affected hours are then recomputed from all of their partial
    aggregates and republished; no other day partitions are read.
    """

    partial_schema: StructType
    published_schema: StructType
    published_key: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        super().__init__(spark, folder, interval)
        self.partials = AppendTable(
            spark, f"{folder}/partials", self.partial_schema, self.published_key[0]
        )
        self.published = DayTable(
            spark, f"{folder}/published", self.published_schema, self.published_key
        )

    @abstractmethod
    def _summarise(self, reactions_df: DataFrame) -> DataFrame:
        """Compute the partial aggregates for one micro-batch."""

    @abstractmethod
    def _combine(self, partials_df: DataFrame) -> DataFrame:
        """Merge all partial aggregates for a time range into the rows to publish."""

    def start(self, source_df: DataFrame) -> list[StreamingQuery]:
        return [
            self._for_each_batch(
                "rollup", route_reactions(parse_events(source_df)), self._store_batch
            )
        ]

    def _store_batch(self, reactions_df: DataFrame, load_id: str) -> None:
        self.partials.append(self._summarise(reactions_df), load_id)
        self._publish(load_id)

    def _publish(self, load_id: str) -> None:
        if affected_hours := distinct_hours(
            self.partials.read_load(load_id), self.published.time_column
        ):
            self.published.replace_hours(
                self._combine(self.partials.read_hours(affected_hours)), affected_hours
            )

    def republish(self) -> None:
        """Rebuild the published table from all partial aggregates."""
        self.published.replace_all(self._combine(self.partials.read()))

    def result(self) -> DataFrame:
        return self.published.read()


class ClosedHours(_PersistedRollup):
    """Computes hourly post counts that are final after the ``grace`` period. Later reactions go to ``late_reactions``.

    Lateness is determined by each reaction's own broker time. Unlike with a watermark, neither batch boundaries nor
    a future-dated reaction can close an hour early.
    """

    partial_schema = published_schema = columns(HOURLY_POST_STATS, late_reactions=LONG)
    published_key = ("hour_start", "post_id")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str | None = None,
        grace: timedelta = HOUR,
    ):
        super().__init__(spark, folder, interval)
        self.grace = grace
        self.late_reactions = AppendTable(
            spark, f"{folder}/late_reactions", columns(REACTIONS, broker_time=TIME)
        )

    def _is_late(self) -> Column:
        return col("broker_time") - hour_start() >= lit(HOUR + self.grace)

    def _store_batch(self, reactions_df: DataFrame, load_id: str) -> None:
        store_rollup = super()._store_batch
        with cached(reactions_df):
            run_concurrently(
                self.spark,
                lambda: store_rollup(reactions_df, load_id),
                lambda: self.late_reactions.append(
                    reactions_df.filter(self._is_late()), load_id
                ),
            )

    def _summarise(self, reactions_df: DataFrame) -> DataFrame:
        return (
            reactions_df.withColumn("late", self._is_late())
            .withColumn("event_type", when(~col("late"), col("event_type")))
            .groupBy(hour_start(), "post_id")
            .agg(
                *reaction_counts("likes_count", "reposts_count"),
                count_if("late").alias("late_reactions"),
            )
        )

    def _combine(self, partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy(*self.published_key).agg(
            *sum_columns("likes_count", "reposts_count", "late_reactions")
        )


class LiveLeaderboard(_PersistedRollup):
    """Ranks the most engaged users per hour. Counts are retained for all users, so a user can re-enter the ranking."""

    partial_schema = columns(
        hour_start=TIME, user_id=TEXT, likes_given=LONG, reposts_made=LONG
    )
    published_schema = columns(
        hour_start=TIME,
        place=INT,
        user_id=TEXT,
        engagement_score=LONG,
        likes_given=LONG,
        reposts_made=LONG,
    )
    published_key = ("hour_start", "place")

    def _summarise(self, reactions_df: DataFrame) -> DataFrame:
        return hourly_actions_given(reactions_df)

    def _combine(self, partials_df: DataFrame) -> DataFrame:
        scored = (
            partials_df.groupBy("hour_start", "user_id")
            .agg(*sum_columns("likes_given", "reposts_made"))
            .withColumn(
                "engagement_score",
                engagement_score(col("reposts_made"), col("likes_given")),
            )
        )
        return top_per_group(
            scored,
            ["hour_start"],
            [desc("engagement_score"), "user_id"],
            LEADERBOARD_SIZE,
        )


class TrendingPosts(_PersistedRollup):
    """Ranks the most liked posts in one-hour windows that slide every 15 minutes."""

    partial_schema = columns(
        window_start=TIME, post_id=TEXT, likes_count=LONG, reposts_count=LONG
    )
    published_schema = columns(
        window_start=TIME, place=INT, post_id=TEXT, likes_count=LONG, reposts_count=LONG
    )
    published_key = ("window_start", "place")

    def _summarise(self, reactions_df: DataFrame) -> DataFrame:
        return (
            reactions_df.groupBy(
                window("created_at", "1 hour", "15 minutes"), "post_id"
            )
            .agg(*reaction_counts("likes_count", "reposts_count"))
            .withColumn("window_start", col("window.start"))
        )

    def _combine(self, partials_df: DataFrame) -> DataFrame:
        counts = partials_df.groupBy("window_start", "post_id").agg(
            *sum_columns("likes_count", "reposts_count")
        )
        return most_liked_posts(counts, "window_start")


class UserSessions(_PersistedRollup):
    """Sessionizes each user's reactions with a maximum gap of 30 minutes. A late reaction can merge two sessions.

    Sessions are published a full day at a time and split at midnight to keep day partitions independent. They are
    merged again on read.
    """

    partial_schema = published_schema = columns(
        user_id=TEXT, first_at=TIME, last_at=TIME, likes=LONG, reposts=LONG
    )
    published_key = ("first_at", "user_id")

    def _publish(self, load_id: str) -> None:
        self.published.replace_days(
            self._combine(self.partials.read(self.partials.days(load_id)))
        )

    def _summarise(self, reactions_df: DataFrame) -> DataFrame:
        return build_session_fragments(reactions_df)

    def _combine(self, partials_df: DataFrame) -> DataFrame:
        return merge_sessions(
            partials_df.withColumn("day", col("first_at").cast("date")), within=["day"]
        )

    def result(self) -> DataFrame:
        daily_sessions = self.published.read()
        gap = lit(SESSION_GAP)
        near_midnight = (col("first_at") - gap).cast("date") < (
            col("last_at") + gap
        ).cast("date")
        sessions = daily_sessions.filter(~near_midnight).unionByName(
            merge_sessions(daily_sessions.filter(near_midnight))
        )
        return sessions.withColumn(
            "engagement_score", engagement_score(col("reposts"), col("likes"))
        )
