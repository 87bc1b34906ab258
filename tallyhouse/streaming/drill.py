"""Fault injection for testing a streaming job's recovery from a failure before checkpointing."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tallyhouse.streaming.job import StreamJob, run_concurrently


class _FailAfterWriteJob(StreamJob):
    """A wrapper that shares a job's checkpoint and fails after writing a batch."""

    def __init__(self, job: StreamJob):
        super().__init__(job.spark, job.folder)
        self._job = job
        self.stopped = False

    def prepare(self, *streams: DataFrame) -> DataFrame:
        return self._job.prepare(*streams)

    def next_step(self) -> int:
        return self._job.next_step()

    def store(self, batch_df: DataFrame, step: int) -> None:
        self._job.store(batch_df, step)
        self.stopped = True
        raise RuntimeError("stopped on purpose for a recovery drill")


def stop_before_recording(job: StreamJob, *streams: DataFrame) -> None:
    """Write the job's next batch, then fail the query before Spark commits it to the checkpoint.

    Spark replays the same batch on restart.
    """
    failing_job = _FailAfterWriteJob(job)
    try:
        run_concurrently([failing_job], *streams)
    except StreamingQueryException:
        if not failing_job.stopped:
            raise
