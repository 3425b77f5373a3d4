"""Readers for snapshots: directories that store each input table as ``<name>.parquet``."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.session import get_run_dir, run_concurrently
from tallyhouse.sources.csv_files import RATINGS_CSV, TAGS_CSV
from tallyhouse.sources.files import scratch_folder, size_in_bytes
from tallyhouse.sources.text_files import write_lines

TABLES = {
    "topic_messages": schemas.TOPIC_MESSAGES,
    "raw_events": schemas.RAW_EVENTS,
    "dm_posts": schemas.DM_POSTS,
    "movie_ratings": schemas.MOVIE_RATINGS,
    "movie_tags": schemas.MOVIE_TAGS,
    "movies": schemas.MOVIES,
    "stop_words": schemas.STOP_WORDS,
    "ratings_csv": schemas.NUMBERED_LINES,
    "tags_csv": schemas.NUMBERED_LINES,
    "text_lines": schemas.NUMBERED_LINES,
    "documents": schemas.DOCUMENTS,
}

# Maps each table that archives a source file line by line to the file name that the jobs expect.
FILES = {"ratings_csv": "ratings.csv", "tags_csv": "tags.csv", "text_lines": "text"}
_HEADERS = {"ratings_csv": RATINGS_CSV.header, "tags_csv": TAGS_CSV.header}

# Compressed sizes: the minimum that justifies a parsing task, and the size at which a scan alone saturates a core.
_BYTES_PER_PARSING_TASK = 256 * 1024
_BYTES_PER_BUSY_CORE = 4 * 1024 * 1024


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a snapshot table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a snapshot table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several snapshot tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df``, a scan of ``path``, if it is small. Use before work that costs far more than a shuffle.

    Small tables have too few row groups to use all of the cluster's cores. Large tables are not shuffled.
    """
    spark = df.sparkSession
    num_bytes = size_in_bytes(spark, path)
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = min(num_cores, num_bytes // _BYTES_PER_PARSING_TASK)
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and num_bytes < num_cores * _BYTES_PER_BUSY_CORE
        else df
    )


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a snapshot table that is expensive to parse, repartitioning it if it is small."""
    return repartition_if_small(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )


@contextmanager
def restored_files(
    spark: SparkSession, data_dir: str, *names: str, in_order: bool = False
) -> Iterator[str]:
    """Yield a shared temporary directory with the archived tables restored as text files, named as in ``FILES``.

    Each is a directory of part files. Unless ``in_order`` is set, lines are unordered and CSVs get the standard header.
    """
    with scratch_folder(spark, get_run_dir(spark), "restored") as temp_dir:

        def restore_file(name: str) -> None:
            path = f"{temp_dir}/{FILES[name]}"
            if in_order:
                write_lines(read_table(spark, data_dir, name).orderBy("line_id"), path)
            else:
                write_lines(
                    read_for_parsing(spark, data_dir, name),
                    path,
                    header=_HEADERS.get(name),
                )

        run_concurrently(spark, *[partial(restore_file, name) for name in names])
        yield temp_dir
