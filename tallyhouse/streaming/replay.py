"""Replay a stored table to streaming jobs as a file stream, for backfills and test runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.text import BYTE_ORDER_MARK
from tallyhouse.storage import files
from tallyhouse.storage.scratch import TemporaryFolder
from tallyhouse.streaming.job import StreamJob, run_concurrently, read_file_stream

REPLAY_BATCH_COUNT = 3


def assign_replay_batch(
    *columns: Column | str, deliveries: int = REPLAY_BATCH_COUNT
) -> Column:
    """Assign each row to one of ``deliveries`` batches by hash partitioning on ``columns``."""
    return F.pmod(F.xxhash64(*columns), F.lit(deliveries))


class Replay:
    """A table staged as numbered batches that are moved to a landing folder one at a time.

    Each batch is a folder with any number of files. It is moved while no job is reading, so it can
    be written by parallel tasks and still become visible atomically.
    """

    def __init__(
        self, rows: DataFrame, batch_id_col: Column, file_format: str = "parquet"
    ):
        """Stage ``rows`` partitioned by ``batch_id_col``, each row's zero-based replay batch ID."""
        self._spark = rows.sparkSession
        self._folder = TemporaryFolder(self._spark, "replay")
        self._outbox, self._landing = (
            f"{self._folder.path}/outbox",
            f"{self._folder.path}/landing",
        )
        writer = rows.withColumn("delivery", batch_id_col).write.partitionBy("delivery")
        writer.format(file_format).save(self._outbox)
        files.make_folder(self._spark, self._landing)
        self.stream = read_file_stream(
            self._spark, self._landing, rows.schema, file_format
        )

    @classmethod
    def of_texts(cls, df: DataFrame, column: str) -> "Replay":
        """Replay a text column as plain text files, so the stream has one row per ``line``."""
        text = F.col(column)
        # Readers strip a byte order mark at the start of a file; prepend a newline to preserve it.
        prefix = F.when(text.startswith(BYTE_ORDER_MARK), "\n").otherwise("")
        lines = df.filter(text.isNotNull()).select(F.concat(prefix, text).alias("line"))
        return cls(lines, assign_replay_batch("line"), "text")

    def waiting(self) -> list[int]:
        """Return the sorted IDs of the batches not yet moved to the landing folder."""
        names = files.list_names(self._spark, self._outbox)
        return sorted(
            int(name.partition("=")[2])
            for name in names
            if name.startswith("delivery=")
        )

    def deliver(self, batch_id: int) -> None:
        """Move one pending batch to the landing folder. This is a no-op for an empty batch."""
        if batch_id in self.waiting():
            source = f"{self._outbox}/delivery={batch_id}"
            files.move(self._spark, source, f"{self._landing}/delivery_{batch_id}")

    def close(self) -> None:
        """Delete this replay's temporary copy of the table."""
        self._folder.remove()


def play(jobs: Sequence[StreamJob], *replays: Replay) -> None:
    """Replay the pending batches in order, running the jobs on the available data after each.

    Afterwards, finalize the jobs and close the replays.
    """
    for batch_id in sorted(
        {batch_id for replay in replays for batch_id in replay.waiting()}
    ):
        for replay in replays:
            replay.deliver(batch_id)
        run_concurrently(jobs, *(replay.stream for replay in replays))
    for job in jobs:
        job.finish()
    for replay in replays:
        replay.close()
