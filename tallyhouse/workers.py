"""Helpers for running this package's NumPy code on Spark executors."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.session import get_shared_dir
from tallyhouse.sources.files import write_new_file

_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE = Path(__file__).resolve().parent
_initialized_app_ids: set[str] = set()


def _build_package_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source_file in _PACKAGE.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(_PACKAGE.parent).as_posix(),
                source_file.read_bytes(),
            )
    return buffer.getvalue()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and limit Arrow batches to 4 MB unless a limit is already configured.

    If the package was imported from an archive, ``--py-files`` has already distributed it to the executors.
    """
    if spark.conf.get(_BATCH_SIZE_SETTING, None) is None:
        spark.conf.set(_BATCH_SIZE_SETTING, "4m")
    sc = spark.sparkContext
    if sc.applicationId not in _initialized_app_ids and _PACKAGE.is_dir():
        archive_path = f"{get_shared_dir(spark)}/{_PACKAGE.name}-{uuid.uuid4().hex}.zip"
        sc.addPyFile(write_new_file(spark, archive_path, _build_package_archive()))
        _initialized_app_ids.add(sc.applicationId)


def _iter_releasing_memory(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batches, releasing unused Arrow memory after each one.

    Arrow's allocator would otherwise retain freed memory, and Python workers are reused across tasks.
    """
    for batch in batches:
        if batch.num_rows:
            yield batch
            pa.default_memory_pool().release_unused()


def map_partitions(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``transform`` to each partition as an iterator of non-empty, size-limited Arrow record batches."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(
        lambda batches: transform(_iter_releasing_memory(batches)), schema
    )


def map_batches(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``transform`` to each Arrow record batch."""
    return map_partitions(df, lambda batches: map(transform, batches), schema)
