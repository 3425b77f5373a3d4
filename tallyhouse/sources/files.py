"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

import time
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.session import materialize, get_run_dir, new_temp_path


def _hadoop_class(spark: SparkSession, name: str) -> JavaObject:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, distinct names of the files and directories matching a glob."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        {status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()}
    )


def max_matching_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically greatest name matching a glob within one directory, or None if none match."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().getName() if matches else None


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories matching a glob. This is much faster than fetching their names from the JVM."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def check_safe_to_overwrite(spark: SparkSession, folder: str, pattern: str) -> None:
    """Raise unless ``folder`` is missing or all of its non-hidden entries match ``pattern``.

    Call this before an overwrite so that a wrong path can only destroy previous output of the same kind.
    """
    num_visible, num_matching = (
        count_matches(spark, f"{folder}/{glob}") for glob in ("[!_.]*", pattern)
    )
    if is_file(spark, folder) or num_visible > num_matching:
        raise FileExistsError(
            f"{folder} holds something other than earlier output, so it is not replaced."
        )


def publish(spark: SparkSession, draft: str, target: str) -> None:
    """Rename a fully written staging directory to ``target``, which must not exist."""
    (fs, source), (_, destination) = _get_fs_and_path(spark, draft), _get_fs_and_path(
        spark, target
    )
    fs.mkdirs(destination.getParent())
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"Could not publish {draft} as {target}.")


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file, overwriting ``target`` if it exists."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.isDirectory(target_path):
        raise IsADirectoryError(target)
    _hadoop_class(spark, "FileUtil").copy(
        *_get_fs_and_path(spark, source), fs, target_path, False, fs.getConf()
    )


def write_new_file(spark: SparkSession, path: str, content: bytes) -> str:
    """Create a small file and return its fully qualified URI. The file must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)
    return fs.makeQualified(hadoop_path).toUri().toString()


def read_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def set_mtimes_in_name_order(spark: SparkSession, pattern: str) -> int:
    """Set mtimes one second apart so a stream reads the matching files in name order. Return the file count."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    for mtime_seconds, status in enumerate(matches, int(time.time()) - len(matches)):
        fs.setTimes(status.getPath(), 1000 * mtime_seconds, -1)
    return len(matches)


@contextmanager
def scratch_folder(
    spark: SparkSession, parent: str, prefix: str = "_draft"
) -> Iterator[str]:
    """Create a temporary directory under ``parent`` and delete only that directory on exit.

    Readers of ``parent`` ignore the directory as long as ``prefix`` starts with an underscore.
    """
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


class IterationCheckpointer:
    """Checkpoints an iterative job, deleting each iteration's data once the next iteration's result is written."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._previous: str | None = None
        self._current = new_temp_path(spark, "iteration")

    def store(self, df: DataFrame) -> DataFrame:
        """Checkpoint a DataFrame needed by the current or next iteration."""
        return materialize(df, self._current)

    def conclude(self, df: DataFrame) -> DataFrame:
        """Checkpoint the iteration's result. The previous iteration's checkpoints can then no longer be read."""
        checkpointed_df = self.store(df)
        if self._previous:
            fs, hadoop_path = _get_fs_and_path(self._spark, self._previous)
            fs.delete(hadoop_path, True)
        self._previous, self._current = self._current, new_temp_path(
            self._spark, "iteration"
        )
        return checkpointed_df


def follow_files(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader for files of any age. By default, Spark skips files a week older than the newest."""
    reader = spark.readStream.option("maxFileAge", "3650000d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def cleanup_run_dir(spark: SparkSession) -> None:
    """Delete this process's run directory. DataFrames backed by it can no longer be read."""
    fs, hadoop_path = _get_fs_and_path(spark, get_run_dir(spark))
    fs.delete(hadoop_path, True)
