"""Streaming jobs, each run by replaying the snapshot's messages or lines in several micro-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tallyhouse.functions.columns import union_by_name
from tallyhouse.jobs import compaction
from tallyhouse.jobs.facts import refresh_aggregates
from tallyhouse.jobs.loading import import_tables, load_messages, stored_messages
from tallyhouse.models.evaluation import fit_in_sample
from tallyhouse.operators.messages import EVENT_COLUMNS, POSITION_COLUMNS, parse_events
from tallyhouse.operators.tag_pairs import count_labelled_tags
from tallyhouse.session import cached, materialize, new_temp_path
from tallyhouse.sources.snapshot import (
    read_for_parsing,
    read_table,
    read_tables,
    table_path,
)
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.authors import ReactionsWithAuthors
from tallyhouse.streaming.deliveries import (
    RunningUserRatings,
    RunningWordCount,
    TagScoring,
)
from tallyhouse.streaming.drill import simulate_crash_recovery
from tallyhouse.streaming.ingest import Ingest, IngestWithFacts, backfill
from tallyhouse.streaming.replay import archived_topic, replay_lines, replay_topic
from tallyhouse.streaming.windows import (
    ClosedHours,
    LiveLeaderboard,
    PostWindows,
    TrendingPosts,
    UserSessions,
)


def _import_feed(warehouse: Warehouse, data_dir: str) -> None:
    import_tables(
        warehouse, *read_tables(warehouse.spark, data_dir, "raw_events", "dm_posts")
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic and return the rows added to the event and post tables."""
    job = Ingest(spark, new_temp_path(spark, "warehouse"))
    return replay_topic(job, data_dir, lambda: _import_feed(job.warehouse, data_dir))


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stored messages per topic partition after a simulated mid-ingest crash and restart."""
    job = Ingest(spark, new_temp_path(spark, "warehouse"))
    _import_feed(job.warehouse, data_dir)
    with archived_topic(spark, data_dir, batches=3) as replay:
        simulate_crash_recovery(job, *replay)
    return job.stored_by_partition()


def stream_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both fact tables after updating them in each micro-batch of the topic."""
    job = IngestWithFacts(spark, new_temp_path(spark, "warehouse"))
    _import_feed(job.warehouse, data_dir)
    refresh_aggregates(job.warehouse)
    return replay_topic(job, data_dir)


def backfill_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an archive of the odd offsets, backfill the rest with a new consumer, and return all stored messages.

    ``outcome`` is 'kept' if the archive load wrote the message to the same table, 'displaced' if an earlier
    message for the same post has since moved it to quarantine, and 'filled' if it was backfilled.
    """
    warehouse = Warehouse(spark, new_temp_path(spark, "warehouse"))
    _import_feed(warehouse, data_dir)
    archive = read_for_parsing(spark, data_dir, "topic_messages").filter(
        "msg_offset % 2 != 0"
    )
    with cached(parse_events(archive)) as parsed:
        load_messages(warehouse, parsed, "archive")
    baseline = materialize(
        stored_messages(warehouse).select(
            *POSITION_COLUMNS, col("target").alias("earlier")
        )
    )
    backfill(spark, table_path(data_dir, "topic_messages"), warehouse.root, "backfill")
    outcome = expr(
        "CASE WHEN earlier IS NULL THEN 'filled' WHEN earlier = target THEN 'kept' ELSE 'displaced' END"
    )
    joined = stored_messages(warehouse).join(baseline, list(POSITION_COLUMNS), "left")
    return joined.withColumn("outcome", outcome).drop("earlier", "event_type")


def compact_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events and posts after ingesting the topic in four micro-batches and compacting the files."""
    job = Ingest(spark, new_temp_path(spark, "warehouse"))
    replay_topic(
        job, data_dir, lambda: _import_feed(job.warehouse, data_dir), batches=4
    )
    compaction.compact_warehouse(job.warehouse)
    events = job.warehouse.raw_events.read().selectExpr(
        "'raw_events' AS table_name",
        *EVENT_COLUMNS,
        "if(msg_offset IS NULL, event_id, NULL) AS original_id",
    )
    posts = job.warehouse.posts().withColumns(
        {"table_name": lit("dm_posts"), "user_id": col("author_id")}
    )
    return union_by_name([events, posts]).select(events.columns)


def _replay_with_stored_posts(spark: SparkSession, data_dir: str) -> Ingest:
    """Replay the topic and return the ingest job. Validation depends on stored posts but not on stored events."""
    job = Ingest(spark, new_temp_path(spark, "warehouse"))
    import_tables(job.warehouse, posts=read_table(spark, data_dir, "dm_posts"))
    replay_topic(job, data_dir)
    return job


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every quarantined message with its rejection reason and hex-encoded payload."""
    quarantine = _replay_with_stored_posts(spark, data_dir).warehouse.quarantine.read()
    return quarantine.select(
        *POSITION_COLUMNS,
        "broker_time",
        "reason",
        F.hex("msg_value").alias("payload_hex"),
    )


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingest job's latest published totals of accepted, ignored and rejected messages."""
    return _replay_with_stored_posts(spark, data_dir).running_totals()


def stream_reactions_with_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reaction in the topic with its post's author, regardless of how late the post arrives."""
    job = ReactionsWithAuthors(spark, new_temp_path(spark, "authors"))
    import_tables(job.warehouse, posts=read_table(spark, data_dir, "dm_posts"))
    return replay_topic(job, data_dir)


def stream_post_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain like and repost counts per post and hour without dropping late reactions."""
    return replay_topic(
        PostWindows(spark, new_temp_path(spark, "post-windows")), data_dir
    )


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reactions per post and hour, tracking those arriving an hour or more after the window ends as late."""
    return replay_topic(
        ClosedHours(spark, new_temp_path(spark, "closed-hours")), data_dir
    )


def stream_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a leaderboard of each hour's top ten users by engagement score."""
    return replay_topic(
        LiveLeaderboard(spark, new_temp_path(spark, "leaderboard")), data_dir
    )


def stream_trending_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most liked posts per one-hour window, sliding every 15 minutes."""
    return replay_topic(
        TrendingPosts(spark, new_temp_path(spark, "trending")), data_dir
    )


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sessions with their reaction counts and engagement scores."""
    return replay_topic(UserSessions(spark, new_temp_path(spark, "sessions")), data_dir)


def stream_user_mean_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each user's rating counts and mean rating as CSV files arrive."""
    job = RunningUserRatings(spark, new_temp_path(spark, "user-ratings"))
    return replay_lines(job, data_dir, "ratings_csv")


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running word counts as text files arrive."""
    job = RunningWordCount(spark, new_temp_path(spark, "word-count"))
    return replay_lines(job, data_dir, "text_lines", deliveries=3)


def stream_tag_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for each incoming tag using a saved copy of the in-sample model."""
    work_dir = new_temp_path(spark, "tag-scoring")
    labelled_tags = count_labelled_tags(
        *read_tables(spark, data_dir, "movie_ratings", "movie_tags")
    )
    fit_in_sample(labelled_tags).model.save(spark, f"{work_dir}/model")
    job = TagScoring(spark, work_dir, model_path=f"{work_dir}/model")
    return replay_lines(job, data_dir, "tags_csv")
