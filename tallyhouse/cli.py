"""Command-line interface with one subcommand per job."""

import argparse
import signal
import threading
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.jobs import (
    compaction,
    csv_loading,
    database,
    facts,
    loading,
    reports,
    staging,
)
from tallyhouse.models.evaluation import fit_in_sample
from tallyhouse.operators.constraints import check_pending_messages
from tallyhouse.operators.leaderboards import LEADERBOARD_SIZE
from tallyhouse.operators.messages import parse_events, peek_topic
from tallyhouse.operators.tag_pairs import count_labelled_tags
from tallyhouse.plans.catalog import discover_queries
from tallyhouse.session import build_session, cached
from tallyhouse.sources.csv_files import RATINGS_CSV, TAGS_CSV, csv_line_stream
from tallyhouse.sources.files import cleanup_run_dir
from tallyhouse.sources.jdbc import URL_VARIABLE, Database
from tallyhouse.sources.text_files import read_lines, text_stream
from tallyhouse.sources.topic import read_topic, read_topic_stream
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import authors, deliveries, ingest, windows
from tallyhouse.streaming.job import StreamJob

_PRESETS = {preset.name: preset for preset in reports.REPORT_STYLES}
_TOPIC_JOBS = {
    "post-windows": windows.PostWindows,
    "closed-hours": windows.ClosedHours,
    "leaderboard": windows.LiveLeaderboard,
    "trending": windows.TrendingPosts,
    "sessions": windows.UserSessions,
    "authors": authors.ReactionsWithAuthors,
}
_FILE_JOBS = {
    "word-count": (deliveries.RunningWordCount, text_stream),
    "user-ratings": (
        deliveries.RunningUserRatings,
        partial(csv_line_stream, layout=RATINGS_CSV),
    ),
}
_MAX_DISPLAY_ROWS = 100


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


_ARGUMENTS = {
    "topic": {"help": "kafka://host:port/topic, or a folder of archived messages"},
    "warehouse": {"help": "the warehouse's root folder"},
    "folder": {"help": "where the job keeps its position and output"},
    "inbox": {"help": "the folder into which files are delivered"},
    "load": {"help": "a name for this load; repeating it adds nothing twice"},
    "csv_folder": {"help": "the folder with ratings*.csv and tags*.csv"},
    "staged": {"help": "the folder of the typed ratings and tags"},
    "model": {"help": "the folder of the saved tag model"},
    "topic_job": {"choices": _TOPIC_JOBS},
    "file_job": {"choices": _FILE_JOBS},
    "--events": {"help": "a Parquet table of events"},
    "--posts": {"help": "a Parquet table of posts"},
    "--hour": {
        "type": datetime.fromisoformat,
        "help": "any time within the hour; by default the latest",
    },
    "--batch-size": {
        "type": int,
        "help": "most messages from Kafka, or files from a folder, per batch",
    },
    "--group": {
        "default": ingest.DEFAULT_GROUP,
        "help": "the consumer group; a new one starts at the beginning",
    },
    "--setting": {
        "type": _parse_setting,
        "action": "append",
        "default": [],
        "help": "NAME=VALUE for the topic's reader",
    },
    "-k": {
        "type": int,
        "default": LEADERBOARD_SIZE,
        "help": "the places on each board",
    },
    "--interval": {
        "help": "such as '1 minute': keep running; by default catch up and end"
    },
    "--with-facts": {
        "action": "store_true",
        "help": "keep the hourly facts current as well",
    },
    "--preset": {"choices": _PRESETS, "default": "in_sample"},
    "--stop-words": {
        "help": "a text file with one word per line; by default MLlib's English list"
    },
    "--staged": {"help": "where to keep the typed tables; by default a work folder"},
    "--output": {"help": "write Parquet to this new folder and show nothing"},
}


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _run_until_signalled(job: StreamJob, source: DataFrame) -> None:
    """Run a streaming job, stopping gracefully after the current micro-batch on SIGTERM or SIGINT."""
    stop = threading.Event()
    previous_handlers = {
        sig: signal.signal(sig, lambda *_: stop.set())
        for sig in (signal.SIGTERM, signal.SIGINT)
    }
    try:
        job.run(source, stop.is_set)
    finally:
        for sig, handler in previous_handlers.items():
            signal.signal(sig, handler)


def _read_messages(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_topic(spark, args.topic, dict(args.setting))


def _peek(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the first messages of the topic."""
    _show(peek_topic(_read_messages(spark, args), _MAX_DISPLAY_ROWS))


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialize a warehouse from existing event and post tables."""
    inputs = ((args.events, schemas.RAW_EVENTS), (args.posts, schemas.DM_POSTS))
    tables = [
        spark.read.schema(schema).parquet(path) if path else None
        for path, schema in inputs
    ]
    loading.import_tables(Warehouse(spark, args.warehouse), *tables)


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the warehouse constraint violations that the topic's messages would cause."""
    violations = check_pending_messages(
        _read_messages(spark, args), Warehouse(spark, args.warehouse).posts()
    )
    _show(violations.groupBy("table_name", "column_name", "violation").count())


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a backlog of messages into the warehouse in one batch."""
    with cached(parse_events(_read_messages(spark, args))) as parsed:
        loading.load_messages(Warehouse(spark, args.warehouse), parsed, args.load)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest the topic into the warehouse from the group's saved offsets, skipping messages already stored."""
    job_class = ingest.IngestWithFacts if args.with_facts else ingest.Ingest
    job = job_class(spark, args.warehouse, args.interval, args.group)
    _run_until_signalled(
        job,
        read_topic_stream(
            spark, args.topic, args.batch_size, args.group, dict(args.setting)
        ),
    )
    _show(job.running_totals())


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the warehouse's small files."""
    _show(compaction.compact_warehouse(Warehouse(spark, args.warehouse)))


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the hourly facts and leaderboards."""
    facts.refresh_aggregates(Warehouse(spark, args.warehouse))


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute the facts and leaderboards for one hour."""
    hour = facts.incremental_update(Warehouse(spark, args.warehouse), args.hour)
    print(f"Recomputed the hour from {hour}." if hour else "The warehouse is empty.")


def _leaderboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the published leaderboards for one hour."""
    warehouse = Warehouse(spark, args.warehouse)
    hour = args.hour or facts.latest_stored_hour(warehouse)
    _show(
        warehouse.leaderboards.read_hours([hour] if hour else []).orderBy(
            "metric", "place"
        )
    )


def _top_users(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the most liked and most engaged users for one hour, using the stored facts."""
    warehouse = Warehouse(spark, args.warehouse)
    leaderboards = facts.stored_top_users(
        warehouse, args.hour or facts.latest_stored_hour(warehouse), args.k
    )
    leaderboards.orderBy("metric", "place").show(2 * args.k, truncate=False)


def _refresh_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild both hourly fact tables in the database configured by environment variables."""
    db = Database.from_environment(spark)
    if not db:
        raise SystemExit(f"Set {URL_VARIABLE}.")
    database.refresh_aggregates(db)


def _stream_topic(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the topic for live counts, rankings, sessions or author enrichment."""
    job = _TOPIC_JOBS[args.topic_job](spark, args.folder, args.interval)
    _run_until_signalled(
        job,
        read_topic_stream(
            spark, args.topic, args.batch_size, settings=dict(args.setting)
        ),
    )
    _show(job.result())


def _stream_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update word counts or user ratings as files arrive."""
    job_class, read_stream = _FILE_JOBS[args.file_job]
    job = job_class(spark, args.folder, args.interval)
    _run_until_signalled(
        job, read_stream(spark, args.inbox, files_per_batch=args.batch_size)
    )
    _show(job.result())


def _stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage ratings and tags CSV files as typed tables."""
    staging.stage_dataset(spark, args.csv_folder, args.staged)


def _load_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load arbitrary CSV files as tables, inferring column names from headers and types from values."""
    for source, schema in csv_loading.load_csv_by_header(
        spark, args.inbox, args.target
    ).schemas.items():
        print(f"{source}: {schema.simpleString()}")


def _merge_ratings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a batch of CSV ratings into a store of each user's latest ratings."""
    staging.merge_rating_delivery(
        staging.RatingStore(spark, args.store), args.delivery, args.load
    )


def _ratings_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the text report on ratings and tags CSV files."""
    stop_words = (
        read_lines(spark, args.stop_words).toDF("word") if args.stop_words else None
    )
    lines = reports.ratings_report(
        spark,
        args.csv_folder,
        args.report,
        _PRESETS[args.preset],
        stop_words,
        args.staged,
    )
    print(*lines.first(), sep="\n")


def _fit_tag_model(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit the tag model on staged ratings and tags, and save it."""
    staged = staging.StagedDataset(spark, args.staged)
    fit = fit_in_sample(
        count_labelled_tags(staged.table(RATINGS_CSV), staged.table(TAGS_CSV))
    )
    fit.model.save(spark, args.model)
    _show(fit.error())


def _score_tags(spark: SparkSession, args: argparse.Namespace) -> None:
    """Predict a rating for every tag in incoming CSV files."""
    job = deliveries.TagScoring(
        spark, args.folder, args.interval, model_path=args.model
    )
    _run_until_signalled(
        job, csv_line_stream(spark, args.inbox, TAGS_CSV, args.batch_size)
    )


def _word_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the words in text files and look up a search term."""
    _show(reports.word_report(spark, args.text, args.term, args.counts, args.answer))


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query against a snapshot folder."""
    result_df = discover_queries()[args.name](spark, args.snapshot)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        _show(result_df)


_COMMANDS: dict[str, tuple[Callable[[SparkSession, argparse.Namespace], None], str]] = {
    "peek": (_peek, "topic --setting"),
    "import": (_import, "warehouse --events --posts"),
    "check": (_check, "topic warehouse --setting"),
    "load": (_load, "topic warehouse load --setting"),
    "ingest": (
        _ingest,
        "topic warehouse --group --setting --batch-size --interval --with-facts",
    ),
    "compact": (_compact, "warehouse"),
    "refresh": (_refresh, "warehouse"),
    "update": (_update, "warehouse --hour"),
    "leaderboard": (_leaderboard, "warehouse --hour"),
    "top-users": (_top_users, "warehouse --hour -k"),
    "refresh-database": (_refresh_database, ""),
    "follow-topic": (
        _stream_topic,
        "topic_job topic folder --setting --batch-size --interval",
    ),
    "follow-files": (_stream_files, "file_job inbox folder --batch-size --interval"),
    "stage": (_stage, "csv_folder staged"),
    "load-csv": (_load_csv, "inbox target"),
    "merge-ratings": (_merge_ratings, "delivery store load"),
    "ratings-report": (
        _ratings_report,
        "csv_folder report --preset --stop-words --staged",
    ),
    "fit-tag-model": (_fit_tag_model, "staged model"),
    "score-tags": (_score_tags, "model inbox folder --batch-size --interval"),
    "word-report": (_word_report, "text term counts answer"),
    "query": (_query, "name snapshot --output"),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Engagement, rating and word count jobs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    arg_specs = _ARGUMENTS | {
        "name": {
            "choices": discover_queries(),
            "metavar": "name",
            "help": "one of: %(choices)s",
        }
    }
    for name, (action, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for argument in arguments.split():
            subparser.add_argument(argument, **arg_specs.get(argument, {}))
    return parser


def run_command(spark: SparkSession, argv: Sequence[str]) -> None:
    """Run one command in an existing Spark session."""
    args = _parser().parse_args(argv)
    args.action(spark, args)


def main() -> None:
    """Run the command from ``sys.argv`` in its own Spark session, then clean up intermediate results."""
    args = _parser().parse_args()
    with build_session(f"tallyhouse {args.command}") as spark:
        try:
            args.action(spark, args)
        finally:
            cleanup_run_dir(spark)
