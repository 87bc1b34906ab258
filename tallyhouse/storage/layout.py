"""Physical table layout: sort order, file sizing and Parquet encoding."""

import json
import math
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MEBIBYTE = 1024 * 1024

# Split small tables into several files so that they are still written in parallel.
SMALL_TABLE_FILES = 8
SMALL_FILE_BYTES = 4 * MEBIBYTE

LAYOUT_KEY = "tallyhouse.layout"


@dataclass(frozen=True)
class Layout:
    """The physical layout of a table. Sort keys need not be unique and do not deduplicate rows.

    Parquet stores min/max statistics for every row group and page, so a filter on the leading
    sort key skips most of a sorted table.
    """

    sort_keys: tuple[str, ...] = ()
    options: Mapping[str, str] = field(default_factory=dict)
    file_bytes: int = 128 * MEBIBYTE

    @classmethod
    def recorded_in(cls, schema: StructType) -> "Layout":
        """Parse the layout from the schema metadata written by :meth:`record_in`."""
        settings = json.loads(schema[0].metadata.get(LAYOUT_KEY, "{}"))
        return cls(tuple(settings.pop("sort_keys", ())), **settings)

    def record_in(self, df: DataFrame) -> DataFrame:
        """Add this layout to the first column's metadata, which Spark saves in each file footer."""
        first_field = df.schema[0]
        layout_metadata = {LAYOUT_KEY: json.dumps(asdict(self))}
        return df.withMetadata(first_field.name, first_field.metadata | layout_metadata)

    def sort_each_file(self, df: DataFrame) -> DataFrame:
        """Sort within partitions. This avoids a shuffle, but key ranges overlap across files."""
        return df.sortWithinPartitions(*self.sort_keys) if self.sort_keys else df

    def sort_as_one_run(self, df: DataFrame, files: int | None = None) -> DataFrame:
        """Sort globally into ``files`` partitions. By default, Spark chooses the partition count.

        Rows are range-partitioned by the sort keys, then by source partition ID. This spreads a
        skewed key over several files, even if its rows are identical, and keeps the assignment
        of rows to files deterministic across task retries.
        """
        if not self.sort_keys:
            return df.repartition(files) if files else df
        range_columns = [*self.sort_keys, "_origin"]
        tagged_df = df.withColumn("_origin", F.spark_partition_id())
        partitioned_df = (
            tagged_df.repartitionByRange(files, *range_columns)
            if files
            else tagged_df.repartitionByRange(*range_columns)
        )
        return self.sort_each_file(partitioned_df.drop("_origin"))

    def files_for(self, size_bytes: int) -> int:
        """Return the target file count for data that currently occupies ``size_bytes`` on disk."""
        min_files = min(SMALL_TABLE_FILES, math.ceil(size_bytes / SMALL_FILE_BYTES))
        return max(1, min_files, math.ceil(size_bytes / self.file_bytes))


def build_parquet_options(
    codec: str = "zstd",
    zstd_level: int = 3,
    delta_columns: Iterable[str] = (),
    dictionary_columns: Iterable[str] = (),
) -> dict[str, str]:
    """Build Parquet writer options for a :class:`Layout`, scoped to that table's writes.

    Spark writes a Parquet file with one codec, such as ``zstd`` or ``lz4_raw``, but encodings
    can differ by column. In version 2 pages, a column without a dictionary is delta-encoded.
    """
    return {
        "compression": codec,
        "parquet.compression.codec.zstd.level": str(zstd_level),
        "parquet.writer.version": "v2",
        **{f"parquet.enable.dictionary#{column}": "false" for column in delta_columns},
        **{
            f"parquet.enable.dictionary#{column}": "true"
            for column in dictionary_columns
        },
    }


def with_file_position(scan_df: DataFrame) -> DataFrame:
    """Add each row's Parquet file name as ``data_file`` and its row index as ``file_row``."""
    return scan_df.selectExpr(
        "*", "_metadata.file_name data_file", "_metadata.row_index file_row"
    )
