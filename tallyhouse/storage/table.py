"""Directory-based Parquet tables with atomic, idempotent writes.

Spark's file writer provides neither guarantee: a retried append duplicates rows, and a failed
overwrite loses the existing data. Each write therefore goes to a new subdirectory, a *segment*,
and is committed by creating an empty marker file of the same name in ``_commits``.

Writes are numbered by *step*, such as a streaming batch ID. A segment's name encodes its step
range. A compaction or overwrite covers the steps of the segments it replaces, so its commit
supersedes them atomically without affecting later appends.

A table supports one appending writer and one compacting writer at a time. Nothing is deleted:
superseded segments are retained for in-flight readers.
"""

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyhouse.storage import files
from tallyhouse.storage.layout import Layout

log = logging.getLogger(__name__)

UNSORTED_LAYOUT = Layout()


class RowCountMismatchError(RuntimeError):
    """Raised when the number of rows written differs from the expected count."""


def validate_row_count(rows: DataFrame, expected: int, table: str) -> None:
    """Raise :class:`RowCountMismatchError` unless there are exactly ``expected`` rows."""
    actual = rows.count()
    if actual != expected:
        raise RowCountMismatchError(
            f"{table} holds {actual} rows where {expected} were expected"
        )


@dataclass(frozen=True)
class Segment:
    """A single write covering steps ``first`` to ``last``, at compaction level ``rewrites``."""

    first: int
    last: int
    rewrites: int = 0
    attempt: str = field(default_factory=lambda: uuid.uuid4().hex[:12])

    @property
    def name(self) -> str:
        return f"{self.first:010d}-{self.last:010d}-{self.rewrites:04d}-{self.attempt}"

    @classmethod
    def from_name(cls, name: str) -> "Segment":
        first, last, rewrites, attempt = name.split("-")
        return cls(int(first), int(last), int(rewrites), attempt)

    @classmethod
    def in_place_of(cls, segments: Sequence["Segment"]) -> "Segment":
        return cls(
            segments[0].first,
            segments[-1].last,
            max(seg.rewrites for seg in segments) + 1,
        )


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table rooted at ``path``. It is empty until its first write."""

    spark: SparkSession
    path: str
    schema: StructType
    layout: Layout = UNSORTED_LAYOUT

    @classmethod
    def of(
        cls, rows: DataFrame, path: str, layout: Layout = UNSORTED_LAYOUT
    ) -> "StoredTable":
        """Create or overwrite the table at ``path`` with ``rows``."""
        table = cls(rows.sparkSession, path, rows.schema, layout)
        table.replace(rows)
        return table

    @classmethod
    def create(
        cls, spark: SparkSession, path: str, schema: StructType, layout: Layout
    ) -> "StoredTable":
        """Create a table with an empty file that records the schema and layout for :meth:`open`."""
        table = cls(spark, path, schema, layout)
        if not table.append(table.read([]), step=0):
            raise FileExistsError(f"there is a table at {path} already")
        return table

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "StoredTable":
        """Open an existing table, reading its schema and layout from the latest segment."""
        table = cls(spark, path, StructType())
        live = table.live_segments()
        if not live:
            raise FileNotFoundError(f"no stored table at {path}")
        file_schema = spark.read.parquet(
            table.folder(live[-1]), recursiveFileLookup=True
        ).schema
        schema = StructType(
            [StructField(column.name, column.dataType) for column in file_schema]
        )
        return cls(spark, path, schema, Layout.recorded_in(file_schema))

    def segments(self) -> list[Segment]:
        """List all committed segments, live or superseded, ordered by first step."""
        names = files.list_names(self.spark, f"{self.path}/_commits")
        return [Segment.from_name(name) for name in names if not name.startswith(".")]

    def live_segments(self) -> list[Segment]:
        """List the segments in the current snapshot, in step order."""
        return filter_live_segments(self.segments())

    def superseded_segments(self) -> list[Segment]:
        """List the segments superseded by a compaction or overwrite."""
        segments = self.segments()
        live = set(filter_live_segments(segments))
        return [segment for segment in segments if segment not in live]

    def next_step(self) -> int:
        """Return the step after the last committed one."""
        return max((segment.last + 1 for segment in self.segments()), default=0)

    def folder(self, segment: Segment) -> str:
        """Return a segment's data directory."""
        return f"{self.path}/{segment.name}"

    def paths(self, segments: Sequence[Segment]) -> list[str]:
        """Return each segment's commit marker and data directory, in safe deletion order."""
        return [
            path for seg in segments for path in (self._marker(seg), self.folder(seg))
        ]

    def committed_at(self, segment: Segment) -> float:
        """Return a segment's commit time in seconds since the epoch."""
        return files.get_modification_time(self.spark, self._marker(segment))

    def stored_bytes(self, segments: Sequence[Segment]) -> int:
        """Return the total on-disk size of ``segments`` in bytes."""
        return sum(
            files.total_bytes(self.spark, self.folder(segment)) for segment in segments
        )

    def list_files(self, segments: Sequence[Segment]) -> DataFrame:
        """List the ``path`` and ``length`` of each data file in ``segments`` without opening it."""
        paths = [self.folder(segment) for segment in segments]
        reader = self.spark.read.format("binaryFile")
        return reader.load(paths, recursiveFileLookup=True).select("path", "length")

    def file_count(self, segments: Sequence[Segment]) -> int:
        """Count the data files in ``segments``."""
        return self.list_files(segments).count()

    def read(self, segments: Sequence[Segment] | None = None) -> DataFrame:
        """Read a snapshot of ``segments`` (default: the live ones), unaffected by later writes."""
        selected = self.live_segments() if segments is None else segments
        reader = self.spark.read.format("parquet").schema(self.schema)
        return reader.load(
            [self.folder(segment) for segment in selected], recursiveFileLookup=True
        )

    def read_step(self, step: int) -> DataFrame:
        """Read the rows appended at ``step``."""
        return self.read(
            [seg for seg in self.live_segments() if seg.first == seg.last == step]
        )

    def append(self, rows: DataFrame, step: int | None = None) -> bool:
        """Append rows, sorted within each file. Return False if ``step`` is already committed."""
        return Appender(self).append(rows, step) is not None

    def append_files(self, rows: DataFrame, file_no: Column) -> None:
        """Append rows as exactly one sorted file per value of ``file_no``."""
        partitioned_df = rows.select(
            *self.schema.names, file_no.alias("file_no")
        ).repartition("file_no")
        sorted_df = partitioned_df.sortWithinPartitions(
            "file_no", *self.layout.sort_keys
        )
        step = self.next_step()
        self._write(sorted_df, Segment(step, step), subfolders=["file_no"])

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, sorted globally. They may derive from this table."""
        self._write(
            self.layout.sort_as_one_run(rows.to(self.schema)),
            Segment(0, self.next_step()),
        )

    def compact(self, file_count: int | None = None, from_step: int = 0) -> None:
        """Compact the live segments from ``from_step`` onward into fewer, globally sorted files."""
        segments = [
            segment for segment in self.live_segments() if segment.first >= from_step
        ]
        if not segments:
            return
        if file_count is None:
            target_file_count = self.layout.files_for(self.stored_bytes(segments))
            file_count = max(1, min(target_file_count, self.file_count(segments) - 1))
        df = self.read(segments)
        sorted_df = self.layout.sort_as_one_run(df, file_count)
        self._write(sorted_df, Segment.in_place_of(segments), expected_rows=df.count())

    def condense(
        self, segments: Sequence[Segment], reducer: Callable[[DataFrame], DataFrame]
    ) -> Segment:
        """Compact consecutive live segments into one, applying ``reducer`` to their rows."""
        merged_segment = Segment.in_place_of(segments)
        self._write(
            self.layout.sort_as_one_run(reducer(self.read(segments))), merged_segment
        )
        return merged_segment

    def take_over(self, source: "StoredTable", segments: Sequence[Segment]) -> Segment:
        """Append consecutive ``source`` segments as one sorted segment, preserving their steps."""
        file_count = self.layout.files_for(source.stored_bytes(segments))
        merged_segment = Segment(segments[0].first, segments[-1].last)
        self._write(
            self.layout.sort_as_one_run(source.read(segments), file_count),
            merged_segment,
        )
        return merged_segment

    def copy_to(self, path: str, layout: Layout) -> "StoredTable":
        """Write a globally sorted copy to ``path`` in ``layout``, overwriting any previous copy."""
        live = self.live_segments()
        df = self.read(live)
        sorted_df = layout.sort_as_one_run(
            df, layout.files_for(self.stored_bytes(live))
        )
        target = StoredTable(self.spark, path, self.schema, layout)
        target._write(
            sorted_df, Segment(0, target.next_step()), expected_rows=df.count()
        )
        return target

    def _write_step(self, rows: DataFrame, step: int) -> Segment:
        segment = Segment(step, step)
        self._write(self.layout.sort_each_file(rows.to(self.schema)), segment)
        return segment

    def _write(
        self,
        rows: DataFrame,
        segment: Segment,
        expected_rows: int | None = None,
        subfolders: Sequence[str] | None = None,
    ) -> None:
        """Write a segment, validate its row count if ``expected_rows`` is set, then commit it."""
        writer = (
            self.layout.record_in(rows)
            .write.format("parquet")
            .options(**self.layout.options)
        )
        writer.save(self.folder(segment), partitionBy=subfolders)
        if expected_rows is not None:
            validate_row_count(
                self.read([segment]), expected_rows, self.folder(segment)
            )
        files.create_marker(self.spark, self._marker(segment))
        log.info("committed %s", self.folder(segment))

    def _marker(self, segment: Segment) -> str:
        return f"{self.path}/_commits/{segment.name}"


class Appender:
    """An append-only writer that lists the commit log once, then tracks the next step in memory."""

    def __init__(self, table: StoredTable):
        self._table = table
        self.next_step = table.next_step()

    def append(self, rows: DataFrame, step: int | None = None) -> Segment | None:
        """Append rows, sorted within each file, unless ``step`` is already committed."""
        table = self._table
        step = self.next_step if step is None else step
        if step < self.next_step:
            log.info("%s holds step %d already", table.path, step)
            return None
        segment = table._write_step(rows, step)
        self.next_step = step + 1
        return segment

    def store(self, rows: DataFrame, step: int) -> DataFrame:
        """Append idempotently and return the rows committed at ``step``, new or existing."""
        segment = self.append(rows, step)
        return self._table.read([segment]) if segment else self._table.read_step(step)


class CompactingWriter:
    """An exclusive table writer that uses compaction to limit the number of ``live`` segments.

    It caches the live segments and lists the commit log again only for an out-of-sequence step.
    """

    def __init__(self, table: StoredTable):
        self.table = table
        self.live: list[Segment] = []

    def next_step(self) -> int:
        """Return the step after the last committed one."""
        self.live = self.live or self.table.live_segments()
        return self.live[-1].last + 1 if self.live else 0

    def holds(self, step: int) -> bool:
        """Return whether ``step`` is already committed. Call this before processing the step."""
        if not self.live or step != self.live[-1].last + 1:
            self.live = self.table.live_segments()
        return bool(self.live) and step <= self.live[-1].last

    def append(self, rows: DataFrame, step: int) -> None:
        """Append the rows for ``step``, which must not be committed yet."""
        self.live = [*self.live, self.table._write_step(rows, step)]

    def condense(
        self, segments: Sequence[Segment], reducer: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact consecutive live segments into one, applying ``reducer`` to their rows."""
        self.live = filter_live_segments(
            [*self.live, self.table.condense(segments, reducer)]
        )

    def condense_in_tiers(
        self, factor: int, reducer: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Run tiered compaction: merge the last ``factor`` segments while they share a level."""
        while (
            len(self.live) >= factor
            and self.live[-factor].rewrites == self.live[-1].rewrites
        ):
            self.condense(self.live[-factor:], reducer)


def filter_live_segments(segments: Sequence[Segment]) -> list[Segment]:
    """Return the segments not superseded by a wider step range or later rewrite, in step order."""
    live: list[Segment] = []
    for segment in sorted(
        segments, key=lambda s: (s.first, -s.last, -s.rewrites, s.attempt)
    ):
        if not live or segment.first > live[-1].last:
            live.append(segment)
    return live


def extract_segment_name(path_column: str) -> Column:
    """Extract the segment name from the data file path in ``path_column``.

    This is the parent directory, or the grandparent for :meth:`StoredTable.append_files` output.
    """
    parent = F.substring_index(F.substring_index(path_column, "/", -2), "/", 1)
    grandparent = F.substring_index(F.substring_index(path_column, "/", -3), "/", 1)
    return F.when(parent.startswith("file_no="), grandparent).otherwise(parent)
