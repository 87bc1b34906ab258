"""Shared lifecycle for streaming jobs: startup, checkpointing and shutdown."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse.storage import files

IDLE_CHECK_SECONDS = 1

# These jobs have no watermark, so their state is unbounded and is stored off-heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
LOCAL_MODE_SETTINGS = {
    # A RocksDB instance that is still open at shutdown can hang the JVM.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    # On a local disk, the default checkpoint file manager spawns shell processes for every rename.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

_query_start_lock = threading.Lock()


class CheckpointMismatch(RuntimeError):
    """Raised when a streaming job's output tables are out of sync with its checkpoint."""


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    file_format: str = "parquet",
    **options: str | int,
) -> DataFrame:
    """Read a folder recursively as a file stream with an explicit schema.

    By default, Spark ignores files more than a week older than the newest file it has seen. This
    reader processes files regardless of age.
    """
    reader = spark.readStream.format(file_format).schema(schema)
    return reader.options(
        recursiveFileLookup=True, maxFileAge="36500d", **options
    ).load(folder)


class StreamJob(ABC):
    """Base class for streaming queries that write each micro-batch under its batch ID (``step``).

    Spark commits a batch only after :meth:`store` returns, and after a restart it replays an
    uncommitted batch with the same rows and ID. Output tables skip batch IDs they already contain,
    which gives exactly-once writes. Batch IDs are only meaningful relative to the checkpoint, so it
    is stored in the job's own ``folder``. The job must be the only writer appending to its tables.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations. By default, return the single input unchanged."""
        (stream,) = streams
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, step: int) -> None:
        """Write one micro-batch. Implementations must be idempotent for a given ``step``."""

    @abstractmethod
    def next_step(self) -> int:
        """Return the batch ID that follows the last fully written batch."""

    def on_start(self) -> None:
        """Called before the query starts or resumes."""
        return

    def on_idle(self) -> None:
        """Called periodically by :func:`run_concurrently`, whether or not rows arrive."""
        return

    def finish(self) -> None:
        """Called once the stream has ended and will not be resumed."""
        return

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without an ``interval``, process available data and stop."""
        self._require_matching_checkpoint()
        self.on_start()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(self.store)
            .option("checkpointLocation", f"{self.folder}/_checkpoint")
            .trigger(**trigger)
        )
        with _query_start_lock, _apply_default_settings(self.spark, self._settings()):
            return writer.start()

    def _require_matching_checkpoint(self) -> None:
        """Raise on a checkpoint mismatch, which could make new batches look already written."""
        num_committed, num_started = (
            self._batches_in(log_name) for log_name in ("commits", "offsets")
        )
        num_stored = self.next_step()
        if not num_committed <= num_stored <= num_started:
            raise CheckpointMismatch(
                f"{self.folder} holds {num_stored} steps, but its checkpoint has recorded {num_committed}: "
                "something else has written to it, or a part of it was lost"
            )

    def _batches_in(self, log_name: str) -> int:
        names = files.list_names(self.spark, f"{self.folder}/_checkpoint/{log_name}")
        return max((int(name) + 1 for name in names if name.isdigit()), default=0)

    def _settings(self) -> dict[str, str]:
        sc = self.spark.sparkContext
        if not (
            sc.master.startswith("local") and files.is_local(self.spark, self.folder)
        ):
            return STATE_STORE_SETTINGS
        # Each shuffle partition has a state store, and the default 200 is too many for one machine.
        shuffle_settings = {"spark.sql.shuffle.partitions": str(sc.defaultParallelism)}
        return STATE_STORE_SETTINGS | LOCAL_MODE_SETTINGS | shuffle_settings


def run_concurrently(
    jobs: Sequence[StreamJob], *streams: DataFrame, interval: str | None = None
) -> None:
    """Run jobs concurrently on the same input until all terminate. If one fails, stop them all."""
    with ExitStack() as stack:
        queries = []
        for job in jobs:
            queries.append(job.start(*streams, interval=interval))
            stack.callback(queries[-1].stop)
        while not all(
            [query.awaitTermination(IDLE_CHECK_SECONDS) for query in queries]
        ):
            for job in jobs:
                job.on_idle()


def run(
    jobs: Sequence[StreamJob], *streams: DataFrame, interval: str | None = None
) -> None:
    """Run the jobs with :func:`run_concurrently`, then finalize each one."""
    run_concurrently(jobs, *streams, interval=interval)
    for job in jobs:
        job.finish()


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings not set on the session. A query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
