"""Base class for streaming jobs: checkpoints, triggers, load IDs and graceful shutdown."""

import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.session import default_settings, get_shuffle_partitions
from tallyhouse.sources.changelog import ChangeLog

# Without a watermark, state is never evicted, so keep it on disk instead of the heap and checkpoint only its changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_POLL_SECONDS = 0.1


class StreamJob(ABC):
    """A streaming job that stores its checkpoints and output under ``folder`` and resumes on restart.

    With a trigger ``interval`` such as '1 minute', it runs until stopped. Otherwise it processes all available data
    and exits. Spark commits a batch to the checkpoint only after it is written, and batch writes are idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        self.spark = spark
        self.folder = folder
        self.interval = interval

    @abstractmethod
    def start(self, source_df: DataFrame) -> list[StreamingQuery]:
        """Start the streaming queries that consume ``source_df``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def run(
        self, source_df: DataFrame, should_stop: Callable[[], bool] = lambda: False
    ) -> None:
        """Run until the job finishes or fails, or until ``should_stop`` is true and the in-flight batch is written.

        If another batch starts before the stop takes effect, it either completes or is reprocessed on restart.
        """
        queries = self.start(source_df)
        try:
            while not all([query.awaitTermination(_POLL_SECONDS) for query in queries]):
                if should_stop():
                    _await_running_batches(queries)
                    break
        finally:
            for query in queries:
                query.stop()

    def _for_each_batch(
        self,
        name: str,
        stream_df: DataFrame,
        write_fn: Callable[[DataFrame, str], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``write_fn`` with each micro-batch and a load ID that is stable across retries."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            write_fn(batch_df, f"{query_id}.{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(write_batch)
            .trigger(**trigger)
            .option("checkpointLocation", f"{self.folder}/_checkpoints/{name}")
        )
        settings = {
            **_STATE_SETTINGS,
            "spark.sql.shuffle.partitions": str(get_shuffle_partitions(self.spark)),
        }
        with default_settings(self.spark, settings):
            return writer.start()

    def _publish_changes(
        self, name: str, aggregate_df: DataFrame, changelog: ChangeLog
    ) -> StreamingQuery:
        """Start a stateful aggregation query that upserts each micro-batch's updated rows into ``changelog``."""

        def upsert(updates_df: DataFrame, load_id: str) -> None:
            if changelog.has_load(load_id):
                # Spark only updates its state when a batch is evaluated, so evaluate it even if it was already written.
                updates_df.write.format("noop").mode("overwrite").save()
            else:
                changelog.upsert(updates_df, load_id)

        return self._for_each_batch(name, aggregate_df, upsert, "update")


def _last_batch_id(query: StreamingQuery) -> int | None:
    progress = query.lastProgress
    return progress["batchId"] if progress else None


def _await_running_batches(queries: Sequence[StreamingQuery]) -> None:
    """Wait until each query is idle or has completed its in-flight micro-batch."""
    for query, initial_batch_id in [
        (query, _last_batch_id(query)) for query in queries
    ]:
        while (
            query.isActive
            and query.status["isTriggerActive"]
            and _last_batch_id(query) == initial_batch_id
        ):
            time.sleep(_POLL_SECONDS)
