"""An aggregate table with one row per key, maintained by upserts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.storage.table import CompactingWriter, Segment, StoredTable

# After this many upserts, the table is compacted to the latest row per key.
MAX_SEGMENTS = 16


class KeyedTable:
    """A merge-on-read table: upserts write only changed keys, reads return the latest row per key.

    Null is a valid key value. Already committed steps are skipped, so a stream can safely replay
    a batch after a restart. Consecutive steps avoid listing the commit log.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: str, keys: Sequence[str]
    ):
        """``columns`` is a DDL schema string covering the key and value columns."""
        self.path = path
        self.keys = list(keys)
        self._versions = StoredTable(
            spark, path, StructType.fromDDL(f"{columns}, _step bigint")
        )
        self._writer = CompactingWriter(self._versions)
        self._values = [
            name for name in self._versions.schema.names[:-1] if name not in keys
        ]

    def next_step(self) -> int:
        """Return the step after the last committed one."""
        return self._versions.next_step()

    def holds(self, step: int) -> bool:
        """Return whether ``step`` is already committed."""
        return self._writer.holds(step)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._current(self._versions.live_segments())

    def upsert(self, rows: DataFrame, step: int) -> bool:
        """Write one new row per changed key. Return False if ``step`` is already committed."""
        if self.holds(step):
            return False
        if len(self._writer.live) >= MAX_SEGMENTS:
            self._writer.condense(self._writer.live, self._newest)
        self._writer.append(rows.withColumn("_step", F.lit(step)), step)
        return True

    def merge(self, updates_df: DataFrame, step: int, **aggregates: Column) -> bool:
        """Aggregate ``updates_df`` with the existing rows and upsert the affected keys.

        Value columns are summed unless overridden in ``aggregates``.
        """
        if self.holds(step):
            return False
        agg_exprs = [
            aggregates.get(name, F.sum(name)).alias(name) for name in self._values
        ]
        union_df = self._current(self._writer.live).unionByName(
            updates_df.withColumn("_changed", F.lit(True)), allowMissingColumns=True
        )
        merged_df = union_df.groupBy(self.keys).agg(
            *agg_exprs, F.max("_changed").alias("_changed")
        )
        return self.upsert(merged_df.filter("_changed").drop("_changed"), step)

    def _current(self, segments: Sequence[Segment]) -> DataFrame:
        versions_df = self._versions.read(segments)
        return (self._newest(versions_df) if len(segments) > 1 else versions_df).drop(
            "_step"
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        latest_values = [F.max_by(name, "_step").alias(name) for name in self._values]
        return versions_df.groupBy(self.keys).agg(
            *latest_values, F.max("_step").alias("_step")
        )
