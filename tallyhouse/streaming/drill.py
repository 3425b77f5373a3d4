"""Crash recovery check: fail the ingest between a batch write and its checkpoint commit, then restart it."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tallyhouse.streaming.ingest import Ingest


class _FaultInjectingIngest(Ingest):
    """Fails after writing a given number of micro-batches, before Spark commits the last one to the checkpoint."""

    def __init__(self, job: Ingest, batches: int):
        super().__init__(job.spark, job.folder, group=job.group)
        self.batches_left = batches

    def store_batch(self, parsed_df: DataFrame, load_id: str) -> None:
        super().store_batch(parsed_df, load_id)
        self.batches_left -= 1
        if not self.batches_left:
            raise InterruptedError("The recovery drill stops the ingest here.")


def simulate_crash_recovery(job: Ingest, messages_df: DataFrame, batches: int) -> None:
    """Ingest a stream of ``batches`` micro-batches, injecting a failure after the second-to-last (or only) one.

    The job is then restarted and run to completion, and run once more with no new input.
    """
    failing_job = _FaultInjectingIngest(job, max(batches - 1, 1))
    try:
        failing_job.run(messages_df)
    except StreamingQueryException:
        if failing_job.batches_left:
            raise
    if batches and failing_job.batches_left:
        raise RuntimeError("The stream ended before the drill could stop it.")
    job.run(messages_df)
    job.run(messages_df)
