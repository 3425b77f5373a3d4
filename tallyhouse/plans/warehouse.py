"""Warehouse batch jobs, each run on a fresh warehouse initialized from the snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from tallyhouse.functions.columns import union_by_name
from tallyhouse.functions.times import HOUR, distinct_hours
from tallyhouse.jobs import database, facts, loading
from tallyhouse.operators import hourly, sketches
from tallyhouse.operators.claims import get_new_posts
from tallyhouse.operators.messages import (
    EVENT_COLUMNS,
    parse_events,
    route_posts,
    route_reactions,
)
from tallyhouse.schemas import HOURLY_POST_STATS, RAW_EVENTS
from tallyhouse.session import cached, materialize, run_concurrently, new_temp_path
from tallyhouse.sources.jdbc import Database, embedded_database
from tallyhouse.sources.snapshot import read_for_parsing, read_table, read_tables
from tallyhouse.sources.tables import DayTable
from tallyhouse.sources.warehouse import Warehouse

_BACKLOG = "backlog"


def _create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_temp_path(spark, "warehouse"))


def _pending(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_events(read_for_parsing(spark, data_dir, "topic_messages"))


def _build_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = _create_empty_warehouse(spark)
    loading.import_tables(
        warehouse, *read_tables(spark, data_dir, "raw_events", "dm_posts")
    )
    facts.refresh_aggregates(warehouse)
    return warehouse


def _build_stale_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Build the warehouse from the snapshot, then load the pending messages without refreshing the facts."""
    with cached(_pending(spark, data_dir)) as parsed:
        warehouse, _ = run_concurrently(
            spark, lambda: _build_warehouse(spark, data_dir), parsed.count
        )
        loading.load_messages(warehouse, parsed, _BACKLOG)
    return warehouse


def refresh_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both fact tables after a full rebuild, which also publishes the leaderboards."""
    return facts.read_facts(_build_warehouse(spark, data_dir))


def incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both fact tables after loading the pending messages and recomputing only the latest hour."""
    warehouse = _build_stale_warehouse(spark, data_dir)
    facts.incremental_update(warehouse)
    return facts.read_facts(warehouse)


def incremental_update_given_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both fact tables after loading the pending messages and recomputing the snapshot's last event hour."""
    warehouse = _build_stale_warehouse(spark, data_dir)
    (last_event_time,) = (
        read_table(spark, data_dir, "raw_events").agg(F.max("created_at")).first()
    )
    if last_event_time:
        facts.incremental_update(warehouse, last_event_time)
    return facts.read_facts(warehouse)


def stored_hour_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query stored facts for the five most liked and five most engaged users in the hour a day before the last event."""
    warehouse, (events, posts) = _create_empty_warehouse(spark), read_tables(
        spark, data_dir, "raw_events", "dm_posts"
    )
    warehouse.user_stats.replace_all(hourly.hourly_user_stats(events, posts))
    (day_before,) = events.agg(F.max("created_at") - lit(24 * HOUR)).first()
    return facts.stored_top_users(warehouse, day_before, k=5)


def append_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the pending reactions and return the event table. ``original_id`` is null in the appended rows."""
    warehouse = _create_empty_warehouse(spark)
    loading.import_tables(warehouse, events=read_table(spark, data_dir, "raw_events"))
    with cached(route_reactions(_pending(spark, data_dir))) as reactions:
        loading.append_raw_events(warehouse, reactions, _BACKLOG)
        loading.append_raw_events(warehouse, reactions.filter("false"), "caught-up")
    original_id = when(isnull("msg_offset"), col("event_id")).alias("original_id")
    return warehouse.raw_events.read().select("event_id", original_id, *EVENT_COLUMNS)


def insert_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the pending posts and return the post table with the number of rejected duplicates per id."""
    warehouse = _create_empty_warehouse(spark)
    loading.import_tables(warehouse, posts=read_table(spark, data_dir, "dm_posts"))
    with cached(route_posts(_pending(spark, data_dir))) as pending_posts:
        loading.insert_posts(warehouse, pending_posts, _BACKLOG)
    rejected_counts = warehouse.quarantine.read().groupBy("post_id").count()
    return (
        warehouse.posts()
        .join(rejected_counts, "post_id", "left")
        .selectExpr(
            "post_id",
            "author_id",
            "created_at",
            "msg_offset IS NOT NULL AS is_new",
            "coalesce(count, 0) AS refused_claims",
        )
    )


def _upsert_with_outcomes(table: DayTable, incoming: DataFrame) -> DataFrame:
    outcomes = table.upsert(incoming)
    return (
        table.read().join(outcomes, list(table.key), "left").fillna({"outcome": "kept"})
    )


def _write_facts_and_parse_pending(
    table: DayTable, initial_facts: DataFrame, data_dir: str
) -> DataFrame:
    """Parse and return the pending messages, writing the initial facts concurrently."""
    pending = _pending(table.spark, data_dir).drop("msg_value")
    return run_concurrently(
        table.spark,
        lambda: materialize(pending),
        lambda: table.replace_all(initial_facts),
    )[0]


def upsert_post_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert post facts for each hour and post with a pending reaction, and return all rows with their outcomes."""
    table = _create_empty_warehouse(spark).post_stats
    events = read_table(spark, data_dir, "raw_events")
    parsed = _write_facts_and_parse_pending(
        table, hourly.hourly_post_stats(events), data_dir
    )
    return _upsert_with_outcomes(
        table, hourly.recount_post_stats(events, route_reactions(parsed))
    )


def _prepare_user_stats_update(
    spark: SparkSession, data_dir: str
) -> tuple[DayTable, DataFrame]:
    """Return the initial user fact table and recomputed stats for the hours in which pending messages add rows."""
    table = _create_empty_warehouse(spark).user_stats
    events, posts = read_tables(spark, data_dir, "raw_events", "dm_posts")
    parsed = _write_facts_and_parse_pending(
        table, hourly.hourly_user_stats(events, posts), data_dir
    )
    new_events = route_reactions(parsed)
    new_posts = materialize(get_new_posts(route_posts(parsed), posts))
    hours = distinct_hours(hourly.activity_times(new_events, new_posts), "created_at")
    return table, hourly.compute_user_stats_for_hours(
        union_by_name([events, new_events]), union_by_name([posts, new_posts]), hours
    )


def upsert_user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert user facts for the hours with pending messages, and return all rows with their outcomes."""
    return _upsert_with_outcomes(*_prepare_user_stats_update(spark, data_dir))


def insert_user_stats_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strict insert outcome and resulting stored totals for each hour with pending messages."""
    table, incoming = _prepare_user_stats_update(spark, data_dir)
    outcomes = facts.insert_non_conflicting_hours(table, incoming)
    stored_totals = (
        table.read()
        .groupBy("hour_start")
        .agg(
            count("*").alias("stored_rows"),
            F.sum("engagement_score").alias("stored_score"),
        )
    )
    return outcomes.join(stored_totals, "hour_start")


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reacting users by hour, by day and overall from one stored sketch per hour."""
    warehouse = _create_empty_warehouse(spark)
    facts.update_user_sketches(warehouse, read_table(spark, data_dir, "raw_events"))
    return sketches.approx_active_users(warehouse.user_sketches.read())


def _compute_post_stats_via_db(db: Database, events: DataFrame) -> DataFrame:
    with (
        db.temporary_table("raw_events", RAW_EVENTS) as event_table,
        db.temporary_table(
            "f_hourly_post_stats", HOURLY_POST_STATS, ["hour_start", "post_id"]
        ) as fact_table,
    ):
        db.append(events, event_table)
        database.refresh_post_stats(db, event_table, fact_table)
        return materialize(db.read(fact_table, split_on="hour_start"))


def database_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly post facts from one database table into another and read them back.

    Uses temporary tables in the database configured in the environment, falling back to an embedded database.
    """
    events = read_table(spark, data_dir, "raw_events")
    if configured_db := Database.from_environment(spark):
        return _compute_post_stats_via_db(configured_db, events)
    with embedded_database(spark) as embedded_db:
        return _compute_post_stats_via_db(embedded_db, events)
