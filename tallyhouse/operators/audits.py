"""Data quality audits for the engagement warehouse: reconciliation, staleness and duplicate detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tallyhouse.functions.columns import union_by_name, sum_columns
from tallyhouse.functions.reactions import (
    LIKE,
    REPOST,
    engagement_score,
    is_reaction,
    event_type_indicator,
)
from tallyhouse.operators.hourly import hour_start


def reconcile_facts(
    post_stats: DataFrame, user_stats: DataFrame, posts: DataFrame
) -> DataFrame:
    """Return hourly totals for both fact tables and for orphans (reactions to posts with no known author).

    Consistent tables satisfy ``post_likes = likes_given = likes_received + orphan_likes``, and likewise for reposts.
    """
    is_orphan = col("author_id").isNull()
    likes = col("likes_count")
    reposts = col("reposts_count")
    post_counts = post_stats.join(posts, "post_id", "left").select(
        "hour_start",
        likes.alias("post_likes"),
        reposts.alias("post_reposts"),
        when(is_orphan, likes).alias("orphan_likes"),
        when(is_orphan, reposts).alias("orphan_reposts"),
        when(is_orphan & (likes + reposts > 0), 1).alias("orphan_posts"),
    )
    return (
        union_by_name([post_counts, user_stats])
        .groupBy("hour_start")
        .agg(
            *sum_columns("post_likes", "post_reposts"),
            *sum_columns(
                "likes_given", "reposts_made", "likes_received", "reposts_received"
            ),
            *sum_columns("orphan_likes", "orphan_reposts", "orphan_posts"),
        )
    )


def find_stale_hours(
    events: DataFrame, posts: DataFrame, added_events: DataFrame, added_posts: DataFrame
) -> DataFrame:
    """Return the hours whose facts change when rows are added to ``events`` and ``posts``, with counts by cause.

    ``adopted_events`` counts existing events on late-arriving posts. These can make an hour with no new rows stale.
    """
    hour, one = hour_start(), lit(1)
    existing_event_counts = (
        events.groupBy(hour, "post_id")
        .agg(count("*").alias("stored_rows"))
        .join(added_posts.select("post_id", one.alias("adopted")), "post_id", "left")
        .selectExpr(
            "hour_start", "stored_rows", "stored_rows * adopted AS adopted_events"
        )
    )
    changes = [
        existing_event_counts,
        posts.select(hour, one.alias("stored_rows")),
        added_events.select(hour, one.alias("added_reactions")),
        added_posts.select(hour, one.alias("added_posts")),
    ]
    was_built = (count("stored_rows") > 0).alias("was_built")
    return (
        union_by_name(changes)
        .groupBy("hour_start")
        .agg(
            *sum_columns("added_reactions", "added_posts", "adopted_events"), was_built
        )
        .filter("added_reactions + added_posts + adopted_events > 0")
    )


def find_duplicate_reactions(events: DataFrame) -> DataFrame:
    """Find duplicate reactions by type, user, post and timestamp, with the excess engagement score they add."""
    surplus_score = (col("copies") - 1) * engagement_score(
        event_type_indicator(REPOST), event_type_indicator(LIKE)
    )
    return (
        events.filter(is_reaction())
        .groupBy("event_type", "user_id", "post_id", "created_at")
        .agg(
            count("*").alias("copies"),
            F.min("event_id").alias("first_event_id"),
            F.max("event_id").alias("last_event_id"),
        )
        .filter("copies > 1")
        .withColumn("surplus_score", surplus_score)
    )
