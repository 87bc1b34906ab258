"""Reclaim disk space from segments superseded by a job's own compactions."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tallyhouse.storage import files
from tallyhouse.storage.table import Segment, StoredTable, filter_live_segments


@dataclass(frozen=True)
class SelfCleaningTable(StoredTable):
    """A stored table that can delete the segments it wrote once they are superseded.

    Only segments committed through this instance are deleted. Files from other writers, previous
    runs and in-progress writes are left untouched.
    """

    _written: set[Segment] = field(
        default_factory=set, init=False, compare=False, repr=False
    )

    def remove_superseded(self, before: float) -> list[Segment]:
        """Delete and return the segments superseded before a cutoff time, in epoch seconds.

        Choose a cutoff earlier than the start of every active reader. If cleanup is interrupted,
        reads are unaffected and the next call deletes the remaining segments.
        """
        written = self._written.copy()
        committed = self.segments()
        recent = {seg for seg in committed if self.committed_at(seg) >= before}
        live_at_cutoff = filter_live_segments(
            [seg for seg in committed if seg not in recent]
        )
        if not live_at_cutoff:
            return []
        candidates = written.difference(
            recent, live_at_cutoff, filter_live_segments(committed)
        )
        expired = [seg for seg in candidates if seg.last <= live_at_cutoff[-1].last]
        for segment in expired:
            self._remove(segment)
        return expired

    def _remove(self, segment: Segment) -> None:
        for path in self.paths([segment]):
            file_system, hadoop_path = files.resolve(self.spark, path)
            if not file_system.delete(hadoop_path, True) and file_system.exists(
                hadoop_path
            ):
                raise OSError(f"cannot remove {path}")
        self._written.remove(segment)

    def _write(self, rows: DataFrame, segment: Segment, **kwargs) -> None:
        super()._write(rows, segment, **kwargs)
        self._written.add(segment)
