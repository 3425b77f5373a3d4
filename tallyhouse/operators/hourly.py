"""Hourly fact aggregations for posts and users.

An event of any type marks its hour, user and post as active, but only types that exactly match like or repost are
counted. Duplicate events and reactions to a user's own posts are included in the counts.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, lit

from tallyhouse.functions.columns import union_by_name, sum_columns
from tallyhouse.functions.reactions import (
    LIKE,
    REPOST,
    engagement_score,
    event_type_indicator,
    reaction_counts,
)
from tallyhouse.functions.times import (
    EPOCH,
    HOUR,
    TimestampLike,
    distinct_hours,
    hour_bucket,
    within_hours,
)

USER_COUNTS = ("likes_given", "likes_received", "reposts_made", "reposts_received")


def hour_start() -> Column:
    """Return ``created_at`` truncated to the hour."""
    return hour_bucket("created_at").alias("hour_start")


def events_in_hour(events: DataFrame, hour: datetime) -> DataFrame:
    """Filter events or posts to those created in the clock hour containing ``hour``."""
    return events.filter(within_hours("created_at", [hour]))


def join_event_authors(events: DataFrame, posts: DataFrame) -> DataFrame:
    """Inner-join events to posts to add the author. A post may have been created after its event.

    The posts table is unbounded, so it has no broadcast hint; adaptive query execution handles skew from hot posts.
    """
    authors = posts.select(
        "post_id", "author_id", col("created_at").alias("post_created_at")
    )
    return events.join(authors, "post_id").select(
        *events.columns, "author_id", "post_created_at"
    )


def hourly_post_stats(events: DataFrame) -> DataFrame:
    """Count likes and reposts per hour and post, including unknown posts."""
    return events.groupBy(hour_start(), "post_id").agg(
        *reaction_counts("likes_count", "reposts_count")
    )


def hourly_actions_given(events: DataFrame) -> DataFrame:
    """Count likes given and reposts made per hour and acting user."""
    return events.groupBy(hour_start(), "user_id").agg(
        *reaction_counts("likes_given", "reposts_made")
    )


def join_post_authors(
    post_stats: DataFrame, posts: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``author_id`` to post stats. Joining after aggregation limits a hot post to one row per hour."""
    return post_stats.join(posts.select("post_id", "author_id"), "post_id", how)


def _select_received_counts(stats_with_authors: DataFrame) -> DataFrame:
    return stats_with_authors.selectExpr(
        "hour_start",
        "author_id AS user_id",
        "likes_count AS likes_received",
        "reposts_count AS reposts_received",
    )


def hourly_actions_received(events: DataFrame, posts: DataFrame) -> DataFrame:
    """Count likes and reposts received per author and event hour."""
    received_counts = _select_received_counts(
        join_post_authors(hourly_post_stats(events), posts, "inner")
    )
    return received_counts.groupBy("hour_start", "user_id").agg(
        *sum_columns("likes_received", "reposts_received")
    )


def hourly_posts_created(posts: DataFrame) -> DataFrame:
    """Count posts created per hour and author."""
    return posts.groupBy(hour_start(), "author_id").agg(count("*").alias("posts_count"))


def aggregate_user_stats(
    events: DataFrame, created_posts: DataFrame, stats_with_authors: DataFrame
) -> DataFrame:
    """Aggregate events, created posts and post stats with ``author_id`` into hourly user facts.

    The inputs are unioned so that a single aggregation replaces a chain of outer joins.
    """
    hour = hour_start()
    given_counts = events.select(
        hour,
        "user_id",
        event_type_indicator(LIKE).alias("likes_given"),
        event_type_indicator(REPOST).alias("reposts_made"),
    )
    authors = created_posts.select(hour, col("author_id").alias("user_id"))
    return (
        union_by_name(
            [given_counts, _select_received_counts(stats_with_authors), authors]
        )
        .groupBy("hour_start", "user_id")
        .agg(*sum_columns(*USER_COUNTS))
        .withColumn(
            "engagement_score",
            engagement_score(col("reposts_made"), col("likes_given")),
        )
    )


def hourly_user_stats(
    events: DataFrame, posts: DataFrame, post_stats: DataFrame | None = None
) -> DataFrame:
    """Compute hourly reaction counts and engagement scores for users who acted, posted or received a reaction.

    Pass ``post_stats`` to reuse precomputed hourly post stats for these events.
    """
    post_counts = hourly_post_stats(events) if post_stats is None else post_stats
    return aggregate_user_stats(
        events, posts, join_post_authors(post_counts, posts, "inner")
    )


def compute_user_stats_for_hours(
    events: DataFrame, posts: DataFrame, hours: Collection[TimestampLike]
) -> DataFrame:
    """Compute ``hourly_user_stats`` for ``hours`` from only their events. Author lookup still uses all posts."""
    in_hours = within_hours("created_at", hours)
    events = events.filter(in_hours)
    return aggregate_user_stats(
        events,
        posts.filter(in_hours),
        join_post_authors(hourly_post_stats(events), posts, "inner"),
    )


def compute_user_stats_for_hour(
    events: DataFrame, posts: DataFrame, hour: datetime | None = None
) -> DataFrame:
    """Compute ``hourly_user_stats`` for one hour, defaulting to the latest."""
    return compute_user_stats_for_hours(
        events, posts, [resolve_hour(events, posts, hour)]
    )


def resolve_hour(
    events: DataFrame, posts: DataFrame, hour: datetime | None
) -> datetime:
    """Return ``hour`` if given, else the latest active hour, or ``EPOCH`` as a placeholder if there is no data."""
    return hour or latest_hour(events, posts).first().hour_start or EPOCH


def recount_post_stats(events: DataFrame, added_events: DataFrame) -> DataFrame:
    """Recompute post stats over both inputs for each (hour, post) key affected by ``added_events``."""
    affected_keys = active_posts(added_events)
    combined_events = union_by_name(
        [
            events.filter(within_hours("created_at", distinct_hours(affected_keys))),
            added_events,
        ]
    )
    return hourly_post_stats(combined_events).join(
        affected_keys, affected_keys.columns, "left_semi"
    )


def activity_times(events: DataFrame, posts: DataFrame) -> DataFrame:
    """Return the ``created_at`` of every event and post."""
    return events.select("created_at").unionByName(posts.select("created_at"))


def latest_hour(events: DataFrame, posts: DataFrame) -> DataFrame:
    """Return one row with the latest hour containing an event or post, null if there is none."""
    return (
        activity_times(events, posts)
        .agg(F.max("created_at").alias("created_at"))
        .select(hour_start())
    )


def active_posts(events: DataFrame) -> DataFrame:
    """Return the distinct posts with an event in each hour."""
    return events.select(hour_start(), "post_id").distinct()


def active_users(events: DataFrame, posts: DataFrame) -> DataFrame:
    """Return the distinct users who acted, posted or received a reaction in each hour."""
    return hourly_user_stats(events, posts).select("hour_start", "user_id")


def active_hours(events: DataFrame, posts: DataFrame) -> DataFrame:
    """Return the active hours in chronological order, with their row, post and user counts."""
    hour = hour_start()
    one = lit(1)
    author = col("author_id").alias("user_id")
    per_post = events.groupBy(hour, "post_id").agg(
        count("*").alias("event_rows"), one.alias("active_posts")
    )
    activity_dfs = [
        per_post.join(posts.select("post_id", author), "post_id", "left"),
        events.select(hour, "user_id"),
        posts.select(hour, author, one.alias("post_rows")),
    ]
    measures = ("event_rows", "post_rows", "active_posts")
    return (
        union_by_name(activity_dfs)
        .groupBy("hour_start", "user_id")
        .agg(*sum_columns(*measures))
        .groupBy("hour_start")
        .agg(*sum_columns(*measures), count("user_id").alias("active_users"))
        .select(
            "hour_start",
            (col("hour_start") + lit(HOUR)).alias("hour_end"),
            *measures,
            "active_users",
            lead("hour_start")
            .over(Window.orderBy("hour_start"))
            .isNull()
            .alias("is_latest"),
        )
        .orderBy("hour_start")
    )


def union_facts(post_stats: DataFrame, user_stats: DataFrame) -> DataFrame:
    """Union both fact tables into a common schema. Post rows populate only the two received counts."""
    users = user_stats.selectExpr(
        "'user' AS fact",
        "hour_start",
        "user_id AS entity_id",
        *USER_COUNTS,
        "engagement_score",
    )
    posts = post_stats.selectExpr(
        "'post' AS fact",
        "hour_start",
        "post_id AS entity_id",
        "likes_count AS likes_received",
        "reposts_count AS reposts_received",
    )
    return union_by_name([users, posts])
