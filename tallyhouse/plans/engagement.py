"""Queries over the stored events and posts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import audits, hourly, leaderboards, network, trends
from tallyhouse.session import materialize
from tallyhouse.sources.snapshot import read_table


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_events")


def _read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dm_posts")


def _read_events_and_posts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _read_events(spark, data_dir), _read_posts(spark, data_dir)


def hourly_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute likes and reposts given and received, and the engagement score, per active user and hour."""
    return hourly.hourly_user_stats(*_read_events_and_posts(spark, data_dir))


def hourly_post_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count likes and reposts per post and hour."""
    return hourly.hourly_post_stats(_read_events(spark, data_dir))


def hourly_actions_given(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count likes given and reposts made per user and hour."""
    return hourly.hourly_actions_given(_read_events(spark, data_dir))


def hourly_actions_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count likes and reposts received per author and hour."""
    return hourly.hourly_actions_received(*_read_events_and_posts(spark, data_dir))


def hourly_posts_created(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts created per author and hour."""
    return hourly.hourly_posts_created(_read_posts(spark, data_dir))


def events_with_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join events to posts, adding each post's author and creation time."""
    return hourly.join_event_authors(*_read_events_and_posts(spark, data_dir))


def events_in_hour(
    spark: SparkSession, data_dir: str, hour: datetime | None = None
) -> DataFrame:
    """Filter events to ``hour``, which defaults to the latest active hour."""
    events, posts = _read_events_and_posts(spark, data_dir)
    return hourly.events_in_hour(events, hourly.resolve_hour(events, posts, hour))


def activity_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamps of all events and posts."""
    return hourly.activity_times(*_read_events_and_posts(spark, data_dir))


def latest_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest active hour, which is the hour an incremental update recomputes."""
    return hourly.latest_hour(*_read_events_and_posts(spark, data_dir))


def active_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity counts for each active hour, flagging the latest hour."""
    return hourly.active_hours(*_read_events_and_posts(spark, data_dir))


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users who generated an event, posted or received a reaction in each hour."""
    return hourly.active_users(*_read_events_and_posts(spark, data_dir))


def active_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each hour, return the posts with at least one event."""
    return hourly.active_posts(_read_events(spark, data_dir))


def hourly_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's top 10 users by likes received and top 10 by engagement score."""
    return leaderboards.hourly_leaderboard(hourly_user_stats(spark, data_dir))


def most_liked_users(
    spark: SparkSession, data_dir: str, hour: datetime | None = None
) -> DataFrame:
    """Return the top 10 users by likes received in ``hour``, which defaults to the latest active hour."""
    return leaderboards.most_liked_users(
        hourly.compute_user_stats_for_hour(
            *_read_events_and_posts(spark, data_dir), hour
        )
    )


def most_engaged_users(
    spark: SparkSession, data_dir: str, hour: datetime | None = None
) -> DataFrame:
    """Return the top 10 users by engagement score in ``hour``, which defaults to the latest active hour."""
    return leaderboards.most_engaged_users(
        hourly.compute_user_stats_for_hour(
            *_read_events_and_posts(spark, data_dir), hour
        )
    )


def hourly_top_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's top 10 posts by likes, with their authors."""
    return leaderboards.hourly_top_posts(
        hourly_post_stats(spark, data_dir), _read_posts(spark, data_dir)
    )


def leaderboard_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each user's streaks of consecutive hours on each leaderboard."""
    return leaderboards.leaderboard_streaks(hourly_leaderboard(spark, data_dir))


def author_top_fans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's top 10 fans by engagement score."""
    return leaderboards.author_top_fans(
        network.build_fan_edges(*_read_events_and_posts(spark, data_dir))
    )


def engagement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up feed-wide reactions, engagement score and distinct users and posts by hour, by day and overall."""
    return trends.engagement_rollup(_read_events(spark, data_dir))


def rolling_user_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rolling 24-hour engagement score and likes received, plus their cumulative score."""
    return trends.rolling_user_engagement(hourly_user_stats(spark, data_dir))


def post_lifetime_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's reaction counts, distinct users, and first, median and last reaction times."""
    return trends.post_lifetime_stats(*_read_events_and_posts(spark, data_dir))


def reconcile_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly totals of the post and user fact tables, and count orphan reactions with no known author."""
    events, posts = _read_events_and_posts(spark, data_dir)
    post_stats = materialize(hourly.hourly_post_stats(events))
    return audits.reconcile_facts(
        post_stats, hourly.hourly_user_stats(events, posts, post_stats), posts
    )


def repeated_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate reactions and the excess engagement score they contribute."""
    return audits.find_duplicate_reactions(_read_events(spark, data_dir))


def user_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted PageRank for users in the fan graph, so reactions from influential users count for more."""
    return network.compute_user_pagerank(
        network.build_fan_edges(*_read_events_and_posts(spark, data_dir))
    )


def mutual_engagement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of users who repost each other and could be gaming the leaderboard."""
    return network.mutual_engagement_groups(*_read_events_and_posts(spark, data_dir))
