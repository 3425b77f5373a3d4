"""Build and maintain the hourly fact tables and leaderboards."""

from collections.abc import Callable, Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from tallyhouse.functions.columns import union_by_name, sum_columns
from tallyhouse.functions.times import (
    TimestampLike,
    distinct_hours,
    start_of_hour,
    within_hours,
)
from tallyhouse.operators.claims import prefilter_posts
from tallyhouse.operators.hourly import (
    union_facts,
    hour_start,
    hourly_post_stats,
    hourly_user_stats,
    latest_hour,
    aggregate_user_stats,
    join_post_authors,
)
from tallyhouse.operators.leaderboards import (
    LEADERBOARD_SIZE,
    hourly_leaderboard,
    top_users,
)
from tallyhouse.operators.messages import route_posts, route_reactions
from tallyhouse.operators.sketches import hourly_user_sketches
from tallyhouse.session import cached, materialize, run_concurrently
from tallyhouse.sources.tables import DayTable, distinct_days
from tallyhouse.sources.warehouse import Warehouse

_TableUpdate = Callable[[DayTable], None]


def refresh_aggregates(warehouse: Warehouse) -> None:
    """Fully refresh both fact tables and the leaderboards from all stored events and posts.

    All hours are computed at once. Each table keeps its existing rows until all of its tasks have succeeded.
    """
    events = warehouse.raw_events.read()
    posts = warehouse.posts()
    warehouse.post_stats.replace_all(hourly_post_stats(events))
    counts = warehouse.post_stats.read()

    def refresh_users() -> None:
        warehouse.user_stats.replace_all(hourly_user_stats(events, posts, counts))
        warehouse.leaderboards.replace_all(
            hourly_leaderboard(warehouse.user_stats.read())
        )

    unclaimed = counts.join(posts, "post_id", "left_anti")
    run_concurrently(
        warehouse.spark,
        refresh_users,
        lambda: warehouse.unclaimed_stats.replace_all(unclaimed),
    )


def _update_fact_tables(
    warehouse: Warehouse,
    hours: Collection[TimestampLike],
    posts: _TableUpdate,
    users: _TableUpdate,
    unclaimed: _TableUpdate,
) -> None:
    """Update the given hours in all derived tables.

    Unclaimed counts (those with no matching post) are updated last, because failure recovery uses them to find
    the hours affected by late-arriving posts.
    """

    def update_users() -> None:
        users(warehouse.user_stats)
        warehouse.leaderboards.replace_hours(
            hourly_leaderboard(warehouse.user_stats.read_hours(hours)), hours
        )

    run_concurrently(warehouse.spark, update_users, lambda: posts(warehouse.post_stats))
    unclaimed(warehouse.unclaimed_stats)


def _post_counts_with_author(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Return hourly post counts with each post's author (null if unknown), without shuffling the stored posts."""
    return join_post_authors(
        hourly_post_stats(events), prefilter_posts(warehouse.posts(), events)
    )


def update_hours(warehouse: Warehouse, hours: Collection[TimestampLike]) -> None:
    """Recompute the given hours of both fact tables and the leaderboards, reading only those hours' events."""
    if not hours:
        return
    events = warehouse.raw_events.read_hours(hours)
    new_posts = warehouse.posts(distinct_days(hours)).filter(
        within_hours("created_at", hours)
    )
    with cached(_post_counts_with_author(warehouse, events)) as counts:
        attributed = counts.filter("author_id IS NOT NULL")
        unclaimed = counts.filter("author_id IS NULL")
        _update_fact_tables(
            warehouse,
            hours,
            posts=lambda table: table.replace_hours(counts, hours),
            users=lambda table: table.replace_hours(
                aggregate_user_stats(events, new_posts, attributed), hours
            ),
            unclaimed=lambda table: table.replace_hours(unclaimed, hours),
        )


def _merge_counts(table: DayTable, existing: DataFrame, deltas: DataFrame) -> DataFrame:
    measures = [name for name in table.schema.names if name not in table.key]
    return (
        union_by_name([existing, deltas])
        .groupBy(*table.key)
        .agg(*sum_columns(*measures))
    )


def apply_load_increment(warehouse: Warehouse, load_id: str) -> None:
    """Incrementally add one load's counts to the fact tables without reading any other events.

    The facts must have been up to date before the load, and the load must not have superseded any post.
    Not idempotent: after a failure, recompute the hours that ``find_affected_hours`` returns for its messages.
    """
    events = warehouse.raw_events.read_load(load_id)
    new_posts = warehouse.dm_posts.read_load(load_id)
    newly_attributed = join_post_authors(
        warehouse.unclaimed_stats.read(), new_posts, "inner"
    )
    with (
        cached(_post_counts_with_author(warehouse, events)) as counts,
        cached(
            aggregate_user_stats(
                events,
                new_posts,
                union_by_name(
                    [counts.filter("author_id IS NOT NULL"), newly_attributed]
                ),
            )
        ) as user_deltas,
    ):
        hours = distinct_hours(user_deltas)

        def merge_unclaimed(existing: DataFrame) -> DataFrame:
            unmatched = existing.join(new_posts, "post_id", "left_anti")
            return _merge_counts(
                warehouse.unclaimed_stats, unmatched, counts.filter("author_id IS NULL")
            )

        _update_fact_tables(
            warehouse,
            hours,
            posts=lambda table: table.add(counts, distinct_days(hours)),
            users=lambda table: table.add(user_deltas, distinct_days(hours)),
            unclaimed=lambda table: table.revise_hours(hours, merge_unclaimed),
        )


def find_affected_hours(
    warehouse: Warehouse, messages: DataFrame
) -> list[TimestampLike]:
    """Return the hours that loading parsed messages may affect: their own and those of earlier reactions to their posts.

    The full post fact table is scanned only if the author of one of these posts has changed.
    """
    claims = route_posts(messages)
    superseded = warehouse.displaced_posts.read().join(claims, "post_id", "left_semi")
    affected = [
        df.select(hour_start())
        for df in (route_reactions(messages), claims, superseded)
    ]
    affected.append(
        warehouse.unclaimed_stats.read().join(claims, "post_id", "left_semi")
    )
    if not superseded.isEmpty():
        affected.append(prefilter_posts(warehouse.post_stats.read(), superseded))
    return distinct_hours(union_by_name(affected))


def latest_stored_hour(warehouse: Warehouse) -> datetime | None:
    """Return the latest hour with an event or post, scanning day partitions from newest to oldest."""
    for day in sorted(
        {*warehouse.raw_events.days(), *warehouse.dm_posts.days()}, reverse=True
    ):
        hour = (
            latest_hour(warehouse.raw_events.read([day]), warehouse.posts([day]))
            .first()
            .hour_start
        )
        if hour:
            return hour
    return None


def incremental_update(
    warehouse: Warehouse, timestamp: datetime | None = None
) -> datetime | None:
    """Recompute and return the hour containing ``timestamp``. Defaults to the latest hour, or a no-op without data."""
    hour = start_of_hour(timestamp) if timestamp else latest_stored_hour(warehouse)
    update_hours(warehouse, [hour] if hour else [])
    return hour


def stored_top_users(
    warehouse: Warehouse, timestamp: datetime | None, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the ``k`` most liked and most engaged users in the hour containing ``timestamp``, using only stored facts."""
    return top_users(
        warehouse.user_stats.read_hours([timestamp] if timestamp else []), k
    )


def insert_non_conflicting_hours(table: DayTable, df: DataFrame) -> DataFrame:
    """Insert hourly facts without overwriting any, rejecting an entire hour if one of its keys already exists.

    Returns each incoming hour with its row count, conflict count and ``outcome`` ('inserted' or 'refused').
    """
    key_columns = list(table.key)
    incoming = materialize(df.select(*table.schema.names))
    existing_keys = table.read(table.days_touched_by(incoming)).select(
        *key_columns, lit(1).alias("clash")
    )
    outcomes = materialize(
        incoming.join(existing_keys, key_columns, "left")
        .groupBy("hour_start")
        .agg(count("*").alias("incoming_rows"), count("clash").alias("clashing_rows"))
        .withColumn("outcome", expr("if(clashing_rows > 0, 'refused', 'inserted')"))
    )
    accepted_hours = distinct_hours(outcomes.filter("clashing_rows = 0"))
    accepted = incoming.filter(within_hours("hour_start", accepted_hours))
    table.revise_days(distinct_days(accepted_hours), accepted.unionByName)
    return outcomes


def update_user_sketches(warehouse: Warehouse, events: DataFrame) -> None:
    """Store hourly sketches of reacting users. ``events`` must contain every event for the days it covers."""
    warehouse.user_sketches.replace_days(hourly_user_sketches(events))


def read_facts(warehouse: Warehouse) -> DataFrame:
    """Return the union of both fact tables in a common schema."""
    return union_facts(warehouse.post_stats.read(), warehouse.user_stats.read())
