"""Engagement beyond the hourly grain: daily rollups, rolling windows, sessions and post lifetimes."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
    lit,
    map_from_arrays,
    stack,
)

from tallyhouse.functions.columns import union_by_name, sum_columns
from tallyhouse.functions.reactions import (
    engagement_score,
    is_reaction,
    reaction_counts,
)
from tallyhouse.functions.times import HOUR, MINUTE, day_bucket, period_index
from tallyhouse.operators.hourly import hour_start
from tallyhouse.operators.ranking import preceding_rows_window, weighted_percentiles

SESSION_GAP = timedelta(minutes=30)


def roll_up_hours(hourly: DataFrame, *aggregates: Column) -> DataFrame:
    """Roll up rows by ``hour_start`` to each ``grain``: 'hour', 'day' and 'all'.

    The 'all' row has a null ``period_start`` and is returned even for empty input. To guarantee this, a
    placeholder row of nulls is added to that group, which the aggregates must ignore.
    """
    hour = col("hour_start")
    periods = stack(
        lit(3), lit("hour"), hour, lit("day"), day_bucket(hour), lit("all"), lit(None)
    )
    placeholder = hourly.sparkSession.range(1, numPartitions=1).select(
        lit("all").alias("grain")
    )
    expanded = union_by_name(
        [hourly.select("*", periods.alias("grain", "period_start")), placeholder]
    )
    return expanded.groupBy("grain", "period_start").agg(*aggregates)


def _count_first_occurrences(
    reactions: DataFrame, entity_col: str, output_col: str
) -> DataFrame:
    """Return hourly reaction counts and a map ``output_col`` from grain to the count of entities new to that period."""
    hour = col("hour_start")
    previous_hour = col("previous_hour")
    first_seen_counts = {
        "hour": count("*"),
        "day": count_if(previous_hour.isNull() | (previous_hour < day_bucket(hour))),
        "all": count_if(previous_hour.isNull()),
    }
    counts_by_grain = map_from_arrays(
        lit(list(first_seen_counts)), array(*first_seen_counts.values())
    )
    return (
        reactions.groupBy(hour_start(), entity_col)
        .agg(*reaction_counts())
        .withColumn(
            "previous_hour",
            lag(hour).over(Window.partitionBy(entity_col).orderBy(hour)),
        )
        .groupBy(hour)
        .agg(*sum_columns("likes", "reposts"), counts_by_grain.alias(output_col))
    )


def engagement_rollup(events: DataFrame) -> DataFrame:
    """Compute feed-wide reactions, score and exact distinct user and post counts by hour, by day and overall.

    Each user and post is counted in its first hour of a period, which avoids replicating the events per grain.
    """
    reactions = events.filter(is_reaction())
    users = _count_first_occurrences(reactions, "user_id", "users")
    posts = _count_first_occurrences(reactions, "post_id", "posts").drop(
        "likes", "reposts"
    )
    scored = users.withColumn(
        "engagement_score", engagement_score(col("reposts"), col("likes"))
    )
    distinct_counts = [
        expr(f"coalesce(sum({name}[grain]), 0) AS {name}")
        for name in ("users", "posts")
    ]
    return roll_up_hours(
        union_by_name([scored, posts]),
        *sum_columns("likes", "reposts", "engagement_score"),
        *distinct_counts,
    )


def rolling_user_engagement(user_stats: DataFrame, hours: int = 24) -> DataFrame:
    """Compute rolling sums over the last ``hours`` clock hours and the cumulative score for each hourly user row.

    The windows run over hourly aggregates, so even the most active user has only one row per hour.
    """
    user_window = Window.partitionBy("user_id").orderBy("hour_number")
    rolling_window = user_window.rangeBetween(1 - hours, 0)
    return user_stats.withColumn(
        "hour_number", period_index(col("hour_start"), HOUR)
    ).select(
        "hour_start",
        "user_id",
        "engagement_score",
        F.sum("engagement_score").over(rolling_window).alias(f"score_{hours}h"),
        F.sum("likes_received").over(rolling_window).alias(f"likes_received_{hours}h"),
        F.sum("engagement_score").over(user_window).alias("score_to_date"),
    )


def post_lifetime_stats(events: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute each post's reaction counts, distinct users, and first, median and last reaction times."""
    reactions = events.filter(is_reaction())
    post_totals = reactions.groupBy("post_id").agg(
        *reaction_counts(),
        count_distinct("user_id").alias("users"),
        F.min("created_at").alias("first_reaction_at"),
        F.max("created_at").alias("last_reaction_at"),
    )
    minute_bucket = period_index(col("created_at"), MINUTE)
    median_times = weighted_percentiles(
        reactions, ["post_id"], "created_at", minute_bucket, lit(1), [50]
    )
    count_cols = ["likes", "reposts", "users"]
    return (
        posts.select("post_id", "author_id")
        .join(post_totals, "post_id", "left")
        .join(
            median_times.select("post_id", col("created_at").alias("half_reached_at")),
            "post_id",
            "left",
        )
        .fillna(0, subset=count_cols)
        .select(
            "post_id",
            "author_id",
            *count_cols,
            "first_reaction_at",
            "half_reached_at",
            "last_reaction_at",
        )
    )


def build_session_fragments(
    reactions: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Pre-aggregate each user's reactions into time buckets of length ``gap``, which cannot span multiple sessions."""
    time_bucket = period_index(col("created_at"), gap).alias("slot")
    return (
        reactions.groupBy("user_id", time_bucket)
        .agg(
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            *reaction_counts(),
        )
        .drop("slot")
    )


def merge_sessions(
    fragments: DataFrame, gap: timedelta = SESSION_GAP, within: Sequence[str] = ()
) -> DataFrame:
    """Merge fragments that overlap or are at most ``gap`` apart into sessions, per user and ``within`` columns."""
    partition_cols = ["user_id", *within]
    user_window = Window.partitionBy(*partition_cols).orderBy("first_at")
    previous_end = F.max("last_at").over(
        preceding_rows_window(partition_cols, "first_at")
    )
    return (
        fragments.withColumn("resumes", col("first_at") - previous_end > lit(gap))
        .withColumn("session", count_if("resumes").over(user_window))
        .groupBy(*partition_cols, "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *sum_columns("likes", "reposts"),
        )
        .drop("session", *within)
    )
