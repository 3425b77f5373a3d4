"""Materialize intermediate results to shared storage, so they survive executor loss and disk usage stays bounded."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import default_settings, materialize, get_run_dir
from tallyhouse.sources.files import scratch_folder

Materializer = Callable[..., DataFrame]


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which Spark deletes each query's shuffle files as soon as the query finishes."""
    return default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def settle(
    rows: DataFrame, folder: str | None = None, **writer_options: Any
) -> DataFrame:
    """Materialize ``rows`` and delete the upstream shuffle files, which are no longer needed."""
    with shuffle_cleanup(rows.sparkSession):
        return materialize(rows, folder, **writer_options)


@contextmanager
def interim_steps(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a variant of ``settle`` that writes temporary tables, which are deleted when the context exits."""
    with scratch_folder(spark, get_run_dir(spark), "interim") as temp_dir:
        yield partial(settle, folder=temp_dir)
