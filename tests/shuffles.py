"""Helpers for measuring a Spark job's input and shuffle volume."""

from collections.abc import Callable

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_stage_metrics(spark: SparkSession, stage_ids: range) -> list[JavaObject]:
    """Return metrics for retained stages. Long sessions evict skipped stages first, and those wrote no data."""
    tracker = spark.sparkContext.statusTracker()
    store = spark.sparkContext._jsc.sc().statusStore()
    return [
        store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def _next_stage_id(spark: SparkSession) -> int:
    spark.sparkContext._jsc.parallelize([0], 1).count()
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    return max(tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds) + 1


def measure_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of rows its scans produce."""
    first_stage_id = _next_stage_id(spark)
    action()
    return sum(
        stage.inputRecords()
        for stage in _get_stage_metrics(
            spark, range(first_stage_id, _next_stage_id(spark))
        )
    )


def measure_shuffle_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of shuffle rows written."""
    first_stage_id = _next_stage_id(spark)
    action()
    return sum(
        stage.shuffleWriteRecords()
        for stage in _get_stage_metrics(
            spark, range(first_stage_id, _next_stage_id(spark))
        )
    )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total number of shuffle bytes written."""
    first_stage_id = _next_stage_id(spark)
    action()
    return sum(
        stage.shuffleWriteBytes()
        for stage in _get_stage_metrics(
            spark, range(first_stage_id, _next_stage_id(spark))
        )
    )
