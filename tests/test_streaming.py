"""Test streaming jobs with out-of-order messages, restarts after every batch, and redelivered batches."""

import itertools
import os
import time

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.jobs.facts import refresh_aggregates
from tallyhouse.jobs.loading import import_tables
from tallyhouse.operators.leaderboards import hourly_leaderboard
from tallyhouse.plans import streams_sql
from tallyhouse.schemas import WORD_COUNTS
from tallyhouse.sources import files
from tallyhouse.sources.changelog import ChangeLog
from tallyhouse.sources.csv_files import RATINGS_CSV, csv_line_stream
from tallyhouse.sources.snapshot import read_table, read_tables, table_path
from tallyhouse.sources.tables import AppendTable
from tallyhouse.sources.text_files import text_stream
from tallyhouse.sources.topic import read_topic_stream
from tallyhouse.streaming.authors import ReactionsWithAuthors
from tallyhouse.streaming.deliveries import RunningUserRatings, RunningWordCount
from tallyhouse.streaming.drill import simulate_crash_recovery
from tallyhouse.streaming.ingest import Ingest, IngestWithFacts, backfill
from tallyhouse.streaming.replay import archived_topic
from tallyhouse.streaming.windows import (
    ClosedHours,
    LiveLeaderboard,
    PostWindows,
    TrendingPosts,
    UserSessions,
)
from tests.builders import at, message, messages, payload
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.snapshots import EDGE_CASE_ROWS


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "job"


def publish_and_run(job, input_dir, rows):
    messages(job.spark, rows).coalesce(1).write.mode("append").parquet(str(input_dir))
    job.run(read_topic_stream(job.spark, str(input_dir)))


def delete_last_commit(folder):
    """Delete each checkpoint's latest commit to simulate a crash between a batch's writes and its commit."""
    for commits_dir in folder.glob("_checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def consume_in_reverse(job, input_dir, folder):
    """Deliver the edge-case messages newest first, so original new_post events arrive after their duplicates."""
    newest_first = sorted(
        EDGE_CASE_ROWS["topic_messages"],
        key=lambda row: (row[5], row[1], row[0]),
        reverse=True,
    )
    for batch in itertools.batched(newest_first, 10):
        publish_and_run(job, input_dir, batch)
        delete_last_commit(folder)
    job.run(read_topic_stream(job.spark, str(input_dir)))


def test_ingest_and_facts_do_not_depend_on_batching(
    spark, awkward_snapshot, inbox, folder
):
    job = IngestWithFacts(spark, str(folder))
    import_tables(
        job.warehouse, *read_tables(spark, awkward_snapshot, "raw_events", "dm_posts")
    )
    refresh_aggregates(job.warehouse)
    consume_in_reverse(job, inbox, folder)

    assert job.warehouse.displaced_posts.load_count()
    assert_matches_sql(job.result(), streams_sql.STREAM_HOURLY_STATS, awkward_snapshot)
    assert_matches_sql(
        Ingest(spark, str(folder)).result(), streams_sql.STREAM_INGEST, awkward_snapshot
    )
    assert_matches_sql(
        job.running_totals(), streams_sql.INGEST_COUNTS, awkward_snapshot
    )
    assert_matches_sql(
        job.stored_by_partition(), streams_sql.STREAM_RESUME, awkward_snapshot
    )
    assert_same_rows(
        job.warehouse.leaderboards.read(),
        hourly_leaderboard(job.warehouse.user_stats.read()),
    )
    assert (
        job.warehouse.raw_events.read()
        .groupBy("event_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


def test_authors_do_not_depend_on_batching(spark, awkward_snapshot, inbox, folder):
    job = ReactionsWithAuthors(spark, str(folder))
    import_tables(job.warehouse, posts=read_table(spark, awkward_snapshot, "dm_posts"))
    consume_in_reverse(job, inbox, folder)
    assert_matches_sql(
        job.result(), streams_sql.STREAM_REACTIONS_WITH_AUTHORS, awkward_snapshot
    )


@pytest.mark.parametrize(
    ("job_type", "sql"),
    [
        pytest.param(PostWindows, streams_sql.STREAM_POST_WINDOWS, id="post windows"),
        pytest.param(ClosedHours, streams_sql.STREAM_CLOSED_HOURS, id="closed hours"),
        pytest.param(LiveLeaderboard, streams_sql.STREAM_LEADERBOARD, id="leaderboard"),
        pytest.param(TrendingPosts, streams_sql.STREAM_TRENDING_POSTS, id="trending"),
        pytest.param(UserSessions, streams_sql.STREAM_USER_SESSIONS, id="sessions"),
    ],
)
def test_windows_do_not_depend_on_batching(
    spark, awkward_snapshot, inbox, folder, job_type, sql
):
    job = job_type(spark, str(folder))
    consume_in_reverse(job, inbox, folder)
    assert_matches_sql(job.result(), sql, awkward_snapshot)


@pytest.mark.parametrize("archive_files", [1, 2, 6])
def test_simulated_crash_is_midstream_regardless_of_files_and_broker_times(
    spark, tmp_path, folder, archive_files
):
    class CountingIngest(Ingest):
        batches = 0

        def store_batch(self, parsed_df, load):
            self.batches += 1
            super().store_batch(parsed_df, load)

    job = CountingIngest(spark, str(folder))
    archive_df = messages(
        spark, [message(offset, payload("like", "bob", "p")) for offset in range(300)]
    )
    archive_df.repartition(archive_files).write.parquet(
        table_path(str(tmp_path), "topic_messages")
    )
    with archived_topic(spark, str(tmp_path), batches=3) as replay:
        simulate_crash_recovery(job, *replay)
    assert (
        job.batches == 2
    ), "the restart redoes the second batch, goes on to the third, and then finds nothing"
    assert job.stored_by_partition().collect() == [(0, 300, 0, 0, 300)]


def test_backfill_is_idempotent_across_consumer_groups(spark, awkward_snapshot, folder):
    warehouse = Ingest(spark, str(folder)).warehouse
    import_tables(warehouse, posts=read_table(spark, awkward_snapshot, "dm_posts"))
    for group in ("first", "second"):
        backfill(
            spark, table_path(awkward_snapshot, "topic_messages"), str(folder), group
        )
        partition_counts_df = Ingest(
            spark, str(folder), group=group
        ).stored_by_partition()
        assert_matches_sql(
            partition_counts_df, streams_sql.STREAM_RESUME, awkward_snapshot
        )


def test_files_with_old_modification_times_are_consumed(spark, inbox, folder):
    word_count = RunningWordCount(spark, f"{folder}/words")
    ingest = Ingest(spark, str(folder))
    month_ago = time.time() - 3e6
    (inbox / "text").mkdir()
    for i, mtime in enumerate([time.time(), month_ago]):
        existing_paths = set(inbox.glob("*/*"))
        (inbox / "text" / f"{i}.txt").write_text("word")
        messages(spark, [message(i, payload("like", "bob", "p"))]).write.mode(
            "append"
        ).parquet(f"{inbox}/topic")
        for path in set(inbox.glob("*/*")) - existing_paths:
            os.utime(path, (mtime, mtime))
        word_count.run(text_stream(spark, f"{inbox}/text"))
        ingest.run(read_topic_stream(spark, f"{inbox}/topic"))
    assert (
        word_count.result().collect() == [("word", 2)] and ingest.result().count() == 2
    )


@pytest.mark.parametrize(
    ("job_type", "rows"),
    {
        IngestWithFacts: 6,
        ReactionsWithAuthors: 2,
        PostWindows: 2,
        ClosedHours: 2,
        LiveLeaderboard: 2,
        TrendingPosts: 8,
        UserSessions: 2,
    }.items(),
)
def test_jobs_handle_min_and_max_valid_timestamps(spark, inbox, folder, job_type, rows):
    job = job_type(spark, str(folder))
    for i, event_time in enumerate(["9999-12-31T23:59", "0001-01-01T00:00"]):
        payloads = [
            payload("like", "bob", f"p{i}", event_time),
            payload("new_post", "ann", f"p{1 - i}", event_time),
        ]
        publish_and_run(job, inbox, map(message, [2 * i, 2 * i + 1], payloads))
    assert job.result().count() == rows


@pytest.mark.parametrize(
    "table", ["f_hourly_post_stats", "f_hourly_user_stats", "unclaimed_stats"]
)
def test_facts_are_not_double_counted_after_failure_between_table_writes(
    spark, inbox, folder, monkeypatch, table
):
    job = IngestWithFacts(spark, str(folder))
    original_publish = files.publish

    def failing_publish(session, staging_path, target_path):
        if staging_path.endswith(f"{table}/_pending"):
            raise OSError("made-up outage")
        original_publish(session, staging_path, target_path)

    publish_and_run(job, inbox, [message(0, payload("like", "bob", "p", at("09:00")))])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up outage"
    ):
        patch.setattr(files, "publish", failing_publish)
        publish_and_run(
            job,
            inbox,
            [
                message(1, payload("like", "bob", "p")),
                message(2, payload("new_post", "ann", "p")),
            ],
        )
    job.run(read_topic_stream(spark, str(inbox)))
    recovered_facts = job.result().collect()
    recovered_leaderboards = job.warehouse.leaderboards.read().collect()
    refresh_aggregates(job.warehouse)
    assert_same_rows(recovered_facts, job.result())
    assert_same_rows(recovered_leaderboards, job.warehouse.leaderboards.read())


def test_unmatched_reaction_is_reattributed_to_each_earlier_post_event(
    spark, inbox, folder
):
    job = ReactionsWithAuthors(spark, str(folder))
    publish_and_run(job, inbox, [message(0, payload("like", "bob", "p1"))])
    assert job.result().select("author_id", "author_source").collect() == [
        (None, "unknown")
    ]
    for offset, (author, broker_time) in enumerate(
        [("third", "12:00"), ("second", "11:00"), ("first", "10:00")], 1
    ):
        publish_and_run(
            job,
            inbox,
            [message(offset, payload("new_post", author, "p1"), at(broker_time))],
        )
        assert job.result().select("author_id", "author_source").collect() == [
            (author, "topic")
        ]
        assert job.waiting.read().isEmpty()


def test_late_reaction_merges_two_sessions_across_midnight(spark, inbox, folder):
    job = UserSessions(spark, str(folder))
    event_times = [at("23:30"), at("00:30", 11), at("00:00", 11)]
    likes = [
        message(offset, payload("like", "bob", "p", event_time))
        for offset, event_time in enumerate(event_times)
    ]
    publish_and_run(job, inbox, likes[:2])
    assert job.result().count() == 2
    publish_and_run(job, inbox, likes[2:])
    assert job.result().collect() == [("bob", event_times[0], event_times[1], 3, 0, 9)]
    job.republish()
    assert job.result().collect() == [("bob", event_times[0], event_times[1], 3, 0, 9)]


def test_hourly_window_closes_exactly_one_hour_after_its_end(spark, inbox, folder):
    job = ClosedHours(spark, str(folder))
    like = payload("like", "bob", "p", at("10:30"))
    broker_times = [at("11:59:59.999999"), at("12:00"), at("01:00")]
    publish_and_run(
        job,
        inbox,
        [
            message(offset, like, broker_time)
            for offset, broker_time in enumerate(broker_times)
        ],
    )
    assert job.result().collect() == [(at("10:00"), "p", 2, 0, 1)]
    assert job.late_reactions.read().select("msg_offset").collect() == [(1,)]


def test_future_event_time_does_not_close_windows(spark, inbox, folder):
    job = PostWindows(spark, str(folder))
    event_times = [at("12:00", 31), at("11:00"), at("08:00")]
    for offset, event_time in enumerate(event_times):
        publish_and_run(
            job, inbox, [message(offset, payload("like", "bob", "p", event_time))]
        )
    assert_same_rows(
        job.result(), [(event_time, "p", 1, 0) for event_time in event_times]
    )


@pytest.mark.parametrize("table", ["raw_events", "dm_posts", "quarantine"])
def test_restart_completes_batch_after_any_table_write_fails(
    spark, inbox, folder, monkeypatch, table
):
    job = Ingest(spark, str(folder))
    original_append = AppendTable.append
    payloads = [
        payload("like", "bob", "p"),
        payload("new_post", "ann", "p"),
        payload("new_post", "cy", "p"),
        b"{",
    ]

    def failing_append(self, df, load):
        if self.path.endswith(table):
            raise OSError("made-up outage")
        original_append(self, df, load)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up outage"
    ):
        patch.setattr(AppendTable, "append", failing_append)
        publish_and_run(
            job,
            inbox,
            [message(offset, value) for offset, value in enumerate(payloads)],
        )
    job.run(read_topic_stream(spark, str(inbox)))
    assert job.stored_by_partition().collect() == [(0, 1, 1, 2, 4)]


def test_graceful_shutdown_finishes_running_batch(spark, inbox, folder):
    class SlowIngest(Ingest):
        began = False

        def store_batch(self, parsed_df, load):
            self.began = True
            time.sleep(1)
            super().store_batch(parsed_df, load)

    job = SlowIngest(spark, str(folder), interval="1 second")
    messages(spark, [message(0, payload("like", "bob", "p"))]).write.mode(
        "append"
    ).parquet(str(inbox))
    job.run(read_topic_stream(spark, str(inbox)), should_stop=lambda: job.began)
    assert job.running_totals().first().likes == 1
    assert (folder / "_checkpoints/ingest/commits/0").exists()
    assert not spark.streams.active


def test_restart_does_not_double_count_lines(spark, inbox, folder):
    job = RunningWordCount(spark, str(folder))
    job.counts = ChangeLog(
        spark, str(folder / "counts"), WORD_COUNTS, ["word"], loads_per_copy=2
    )
    for i, text in enumerate(["to be", "or not", "", "to be", "be brief"]):
        (inbox / f"{i}.txt").write_text(text + "\n")
        job.run(text_stream(spark, str(inbox)))
        delete_last_commit(folder)
    assert dict(job.result().collect()) == {
        "to": 2,
        "be": 3,
        "or": 1,
        "not": 1,
        "brief": 1,
    }


def test_malformed_rating_lines_are_quarantined_once(spark, inbox, folder):
    job = RunningUserRatings(spark, str(folder))
    # The second data line of each file is intentionally malformed.
    for i, text in enumerate(["1,10,4.0,1\n1;10\n,10,,1", "1,20,3.0,2\n1,x,3.0,2"]):
        (inbox / f"{i}.csv").write_text(f"userId,movieId,rating,timestamp\n{text}\n")
        job.run(text_stream(spark, str(inbox)))
        delete_last_commit(folder)
    assert_same_rows(job.result(), [(1, 2, 1, 3.5), (None, 0, 0, None)])
    assert_same_rows(job.damaged.read(), [("1;10",), ("1,x,3.0,2",)])


def test_csv_with_reordered_columns_is_rejected_until_corrected(spark, inbox, folder):
    job = RunningUserRatings(spark, str(folder))
    source = csv_line_stream(spark, str(inbox), RATINGS_CSV)
    (inbox / "sound.csv").write_text("userId,movieId,rating,timestamp\n1,10,4.0,1\n")
    (inbox / "swapped.csv").write_text(
        '"movieId",userId,rating,timestamp\n20,1,3.0,2\n'
    )
    with pytest.raises(
        StreamingQueryException,
        match="swapped.csv does not have its columns in the order",
    ):
        job.run(source)
    assert job.result().isEmpty() and job.damaged.read().isEmpty()
    (inbox / "swapped.csv").write_text("userId,movieId,rating,timestamp\n1,20,3.0,2\n")
    job.run(source)
    assert_same_rows(job.result(), [(1, 2, 1, 3.5)])
