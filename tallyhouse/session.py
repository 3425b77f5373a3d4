"""Helpers for Spark sessions, shared working directories, caching, materialization and concurrent actions."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
    # Reuse generated code: one ingest batch overflows the default codegen cache, and isolation gives each stream its own.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression takes longer than building the plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_RUN_NAME = f"tallyhouse-{uuid.uuid4().hex}"


def build_session(
    app_name: str = "tallyhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def build_aggregate_pushdown_session(spark: SparkSession) -> SparkSession:
    """Clone the session with Parquet aggregate pushdown, which reads whole-file count, min and max from footers.

    The setting is session-wide, and ``spark`` may be running other jobs concurrently.
    """
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set("spark.sql.sources.useV1SourceList", "")
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return session


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, which the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tallyhouse-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def get_run_dir(spark: SparkSession) -> str:
    """Return the shared subdirectory reserved for all of this process's intermediate results."""
    return f"{get_shared_dir(spark)}/{_RUN_NAME}"


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path under the run directory."""
    return f"{get_run_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, folder: str | None = None, **writer_options: Any
) -> DataFrame:
    """Write ``rows`` as Parquet under the shared directory, or a ``folder`` within it, and read them back.

    The copy survives executor loss, truncates the lineage, and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{folder or get_run_dir(spark)}/step-{uuid.uuid4().hex}"
    rows.write.options(**writer_options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the context. Blocks lost to executor failure are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first exception, if any.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count to use where AQE does not apply: the configured value, else one per core."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )


def compute_num_partitions(
    spark: SparkSession, num_items: int, at_most: int, worth_a_core: int
) -> int:
    """Return a partition count that limits each partition to ``at_most`` items.

    Uses more partitions if otherwise idle cores would each get at least ``worth_a_core`` items.
    """
    return max(
        math.ceil(num_items / at_most),
        min(spark.sparkContext.defaultParallelism, num_items // worth_a_core),
        1,
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` for the duration of the context, skipping keys already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
