"""Direct and buffered ingestion of micro-batches into a sorted table.

Both jobs list the commit log on startup and then track their position in memory, so the cost of
a batch does not grow with the table's history.
"""

import logging
import threading
import time
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.schemas import LONG, TEXT, schema_of
from tallyhouse.sources.tables import create_literal_df
from tallyhouse.storage import catalog
from tallyhouse.storage.table import (
    Appender,
    Segment,
    StoredTable,
    extract_segment_name,
)
from tallyhouse.streaming.job import StreamJob

log = logging.getLogger(__name__)


class DirectIngest(StreamJob):
    """Appends each micro-batch immediately, minimizing latency at the cost of many small files."""

    def __init__(self, target: StoredTable):
        super().__init__(target.spark, target.path)
        self.target = target
        self._appender: Appender | None = None

    def on_start(self) -> None:
        self._appender = None

    def store(self, batch_df: DataFrame, step: int) -> None:
        self._appender = self._appender or Appender(self.target)
        self._appender.append(batch_df, step)

    def next_step(self) -> int:
        return self.target.next_step()


@dataclass(frozen=True)
class FlushLimits:
    """Flush thresholds. A buffer is flushed when it reaches all minimums or any maximum.

    Age is measured from the oldest buffered batch, and size is the total bytes on disk.
    """

    min_seconds: float = 10
    max_seconds: float = 100
    min_rows: float = 10_000
    max_rows: float = 1_000_000
    min_bytes: float = 10_000_000
    max_bytes: float = 100_000_000

    @classmethod
    def out_of_reach(cls) -> "FlushLimits":
        """Return infinite thresholds, so rows stay buffered until explicitly drained."""
        return cls(*[float("inf")] * 6)

    def reached(self, seconds: float, row_count: int, size_bytes: int) -> bool:
        """Return whether a buffer of this age, row count and size should be flushed."""
        if (
            seconds >= self.max_seconds
            or row_count >= self.max_rows
            or size_bytes >= self.max_bytes
        ):
            return True
        return (
            seconds >= self.min_seconds
            and row_count >= self.min_rows
            and size_bytes >= self.min_bytes
        )


DEFAULT_FLUSH_LIMITS = FlushLimits()

BUFFER_FOLDER = "buffer"
STEP_COLUMN = "first_step"


class _BufferedBatch(NamedTuple):
    segment: Segment
    rows: int
    size: int
    stored_at: float


class _SqlNames(NamedTuple):
    flushed: str
    arrivals: str
    view: str


class BufferedIngest(StreamJob):
    """Stages micro-batches in a buffer table and flushes them to the target in larger sorted runs.

    A flush preserves the step numbers of its batches, and a batch is pending until the target
    reaches its step. Committing a flush is therefore the only state transition, so neither a
    restarted job nor a reader can see duplicate or missing rows.
    """

    def __init__(self, target: StoredTable, limits: FlushLimits = DEFAULT_FLUSH_LIMITS):
        super().__init__(target.spark, target.path)
        self.target = target
        self.limits = limits
        self._buffer = StoredTable(
            target.spark, f"{target.path}/{BUFFER_FOLDER}", target.schema
        )
        self._appender: Appender | None = None
        self._waiting: list[_BufferedBatch] = []
        self._names: _SqlNames | None = None
        self._changing = threading.Lock()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "BufferedIngest":
        """Open the table at ``path`` and its buffer, if any. Works even before the first flush."""
        try:
            return cls(StoredTable.open(spark, path))
        except FileNotFoundError:
            buffer = StoredTable.open(spark, f"{path}/{BUFFER_FOLDER}")
            return cls(StoredTable(spark, path, buffer.schema))

    def publish(self, table_name: str, view_name: str) -> None:
        """Register the target table in the catalog, plus a view of its flushed and pending rows.

        The job keeps both up to date. Each flush and buffered batch is a partition keyed by its
        first step. The view reads the target below a boundary step and the buffer from that step
        onward. A flush moves the boundary atomically, so readers see each row exactly once.
        """
        names = _SqlNames(table_name, f"{view_name}_arrivals", view_name)
        with self._changing:
            catalog.register_appends(self.target, names.flushed, STEP_COLUMN)
            catalog.register_appends(self._buffer, names.arrivals, STEP_COLUMN)
            self._names = names
            self._move_boundary(self.target.next_step())

    def on_start(self) -> None:
        """Reset the cached position, and resync the catalog if an interrupted run left it stale."""
        if self._names and self._appender and not self._is_current():
            self.publish(self._names.flushed, self._names.view)
        self._appender = None

    def store(self, batch_df: DataFrame, step: int) -> None:
        with self._changing:
            self._find_position()
            if segment := self._appender.append(batch_df, step):
                if self._names:
                    catalog.register_segments(
                        self._buffer, [segment], self._names.arrivals, STEP_COLUMN
                    )
                self._waiting.append(self._measure(segment))
        self._flush(only_if_due=True)

    def next_step(self) -> int:
        return max(self._buffer.next_step(), self.target.next_step())

    def on_idle(self) -> None:
        """Enforce the age thresholds while the stream is idle."""
        self._flush(only_if_due=True)

    def finish(self) -> None:
        """Drain the buffer regardless of the flush thresholds."""
        self._flush(only_if_due=False)

    def read(self) -> DataFrame:
        """Return every flushed and pending row exactly once, without triggering a flush."""
        flushed = self.target.live_segments()
        return self.target.read(flushed).union(
            self._buffer.read(self._waiting_after(flushed))
        )

    def read_waiting(self) -> DataFrame:
        """Return the buffered rows that have not been flushed yet."""
        return self._buffer.read(self._waiting_after(self.target.live_segments()))

    def read_flushes(self) -> DataFrame:
        """Return the flushed rows with a 1-based ``flush_no`` identifying their flush.

        This reads the original flush files, so segments superseded by compaction must still exist.
        """
        flushes = [
            segment for segment in self.target.segments() if segment.rewrites == 0
        ]
        flush_numbers_df = create_literal_df(
            self.spark,
            [
                (segment.name, flush_no)
                for flush_no, segment in enumerate(flushes, start=1)
            ],
            schema_of(_segment=TEXT, flush_no=LONG),
        )
        df = self.target.read(flushes).withColumn(
            "_segment", extract_segment_name("_metadata.file_path")
        )
        return df.join(flush_numbers_df, "_segment", "left").drop("_segment")

    def flushed_paths(self) -> list[str]:
        """Return the paths of buffer segments that have been flushed and can be cleaned up."""
        next_unflushed_step = self.target.next_step()
        flushed = [
            seg for seg in self._buffer.segments() if seg.last < next_unflushed_step
        ]
        return self._buffer.paths(flushed)

    def _waiting_after(self, flushed: Sequence[Segment]) -> list[Segment]:
        last_flushed_step = flushed[-1].last if flushed else -1
        return [
            seg for seg in self._buffer.live_segments() if seg.first > last_flushed_step
        ]

    def _is_current(self) -> bool:
        cached_segments = [batch.segment for batch in self._waiting]
        return cached_segments == self._waiting_after(self.target.live_segments())

    def _find_position(self) -> None:
        if self._appender is None:
            cached_batches = {batch.segment: batch for batch in self._waiting}
            pending = self._waiting_after(self.target.live_segments())
            self._waiting = [
                cached_batches.get(seg) or self._measure(seg) for seg in pending
            ]
            self._appender = Appender(self._buffer)

    def _flush(self, only_if_due: bool) -> None:
        with self._changing:
            self._find_position()
            non_empty = [batch for batch in self._waiting if batch.rows]
            if not non_empty:
                return
            row_count = sum(b.rows for b in non_empty)
            size_bytes = sum(b.size for b in non_empty)
            age = time.time() - non_empty[0].stored_at
            if only_if_due and not self.limits.reached(age, row_count, size_bytes):
                return
            log.info(
                "flushing %d rows of %d bytes after %.0f seconds",
                row_count,
                size_bytes,
                age,
            )
            segment = self.target.take_over(
                self._buffer, [b.segment for b in self._waiting]
            )
            if self._names:
                catalog.register_segments(
                    self.target, [segment], self._names.flushed, STEP_COLUMN
                )
                self._move_boundary(segment.last + 1)
            self._waiting = []

    def _measure(self, segment: Segment) -> _BufferedBatch:
        row_count = self._buffer.read([segment]).count()
        size_bytes = self._buffer.stored_bytes([segment])
        return _BufferedBatch(
            segment, row_count, size_bytes, self._buffer.committed_at(segment)
        )

    def _move_boundary(self, step: int) -> None:
        select_clause = f"SELECT * EXCEPT ({STEP_COLUMN})"
        catalog.create_or_replace_view(
            self.spark,
            self._names.view,
            f"{select_clause} FROM {{flushed}} WHERE {STEP_COLUMN} < {step} "
            f"UNION ALL {select_clause} FROM {{arrivals}} WHERE {STEP_COLUMN} >= {step}",
            flushed=self._names.flushed,
            arrivals=self._names.arrivals,
        )
