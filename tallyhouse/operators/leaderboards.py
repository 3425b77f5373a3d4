"""User and post leaderboards. Ranks are unique, ties are broken by ascending id, and zero values are included."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from tallyhouse.functions.columns import union_by_name
from tallyhouse.functions.times import HOUR, period_index
from tallyhouse.operators.ranking import top_k_overall, top_per_group

LEADERBOARD_SIZE = 10
LEADERBOARD_METRICS = ("likes_received", "engagement_score")


def hourly_leaderboard(
    user_stats: DataFrame,
    metrics: Sequence[str] = LEADERBOARD_METRICS,
    k: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Return the top ``k`` users for each hour and metric."""
    candidates = user_stats.unpivot(
        ["hour_start", "user_id"], list(metrics), "metric", "metric_value"
    )
    ranked = top_per_group(
        candidates, ["hour_start", "metric"], [desc("metric_value"), "user_id"], k
    )
    return ranked.select("hour_start", "metric", "place", "user_id", "metric_value")


def most_liked_users(hour_stats: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top ``k`` users by likes received, given one hour of user facts."""
    ranked = top_k_overall(hour_stats, [desc("likes_received"), "user_id"], k)
    return ranked.select("hour_start", "place", "user_id", "likes_received")


def most_engaged_users(hour_stats: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the top ``k`` users by engagement score, given one hour of user facts."""
    ranked = top_k_overall(hour_stats, [desc("engagement_score"), "user_id"], k)
    return ranked.select(
        "hour_start",
        "place",
        "user_id",
        "engagement_score",
        "likes_given",
        "reposts_made",
    )


def most_liked_posts(
    post_stats: DataFrame, period_col: str, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top ``k`` posts by likes for each value of ``period_col``."""
    ranked = top_per_group(
        post_stats, [period_col], [desc("likes_count"), "post_id"], k
    )
    return ranked.select(period_col, "place", "post_id", "likes_count", "reposts_count")


def hourly_top_posts(
    post_stats: DataFrame, posts: DataFrame, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top ``k`` posts by likes per hour, with ``author_id`` (null for unknown posts)."""
    return (
        most_liked_posts(post_stats, "hour_start", k)
        .join(posts, "post_id", "left")
        .select(
            "hour_start",
            "place",
            "post_id",
            "author_id",
            "likes_count",
            "reposts_count",
        )
    )


def leaderboard_streaks(leaderboards: DataFrame) -> DataFrame:
    """Return each streak of consecutive hours that a user spent on a leaderboard, with the best rank reached."""
    row_number = F.row_number().over(
        Window.partitionBy("metric", "user_id").orderBy("hour_start")
    )
    # Gaps and islands: the hour index minus the row number stays constant until an hour is skipped.
    streak_id = period_index(col("hour_start"), HOUR) - row_number
    return (
        leaderboards.withColumn("streak", streak_id)
        .groupBy("metric", "user_id", "streak")
        .agg(
            F.min("hour_start").alias("first_hour"),
            F.max("hour_start").alias("last_hour"),
            count("*").alias("streak_hours"),
            F.min("place").alias("best_place"),
        )
        .drop("streak")
    )


def author_top_fans(fan_edges: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return each author's top ``k`` fans by engagement score, given the output of ``build_fan_edges``."""
    ranked = top_per_group(
        fan_edges, ["author_id"], [desc("engagement_score"), "user_id"], k
    )
    return ranked.select(
        "author_id", "place", "user_id", "likes", "reposts", "engagement_score"
    )


def top_users(hour_stats: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return both leaderboards for one hour of user facts, with each user's ``metric``, ``place`` and measures."""
    leaderboards = [
        top_k_overall(hour_stats, [desc(metric), "user_id"], k).withColumn(
            "metric", lit(metric)
        )
        for metric in LEADERBOARD_METRICS
    ]
    measures = [*LEADERBOARD_METRICS, "likes_given", "reposts_made"]
    return union_by_name(leaderboards).select(
        "hour_start", "metric", "place", "user_id", *measures
    )
