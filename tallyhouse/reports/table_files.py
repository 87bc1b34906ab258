"""Reports on stored tables: their files, their sizes and their data-skipping metadata."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.exact import percent
from tallyhouse.operators.joins import union_by_name, sums
from tallyhouse.storage.table import (
    Segment,
    StoredTable,
    filter_live_segments,
    extract_segment_name,
)

# A Parquet file starts with a 4-byte magic number and ends with a 4-byte footer length and the
# same magic number.
PARQUET_FRAMING_BYTES = 12

DELTA_ENCODING = "DELTA_BINARY_PACKED"


def count_files_by_state(tables: Mapping[str, StoredTable]) -> DataFrame:
    """Count data files and rows per table, with ``active`` 1 for live files and 0 for superseded."""
    state_counts = []
    for name, table in tables.items():
        segments = table.segments()
        live = filter_live_segments(segments)
        superseded = list(set(segments).difference(live))
        state_counts += [
            _count_files_and_rows(name, table, 1, live),
            _count_files_and_rows(name, table, 0, superseded),
        ]
    return union_by_name(state_counts).orderBy("table_name", F.desc("active"))


def _count_files_and_rows(
    name: str, table: StoredTable, active: int, segments: Sequence[Segment]
) -> DataFrame:
    files = table.list_files(segments)
    row_markers = table.read(segments).selectExpr("true AS is_row")
    return union_by_name([files, row_markers]).agg(
        F.lit(name).alias("table_name"),
        F.lit(active).cast("smallint").alias("active"),
        F.count("path").alias("file_count"),
        F.count("is_row").alias("row_count"),
    )


def summarize_writes(tables: Mapping[str, StoredTable], **totals: str) -> DataFrame:
    """Return each table's live row, write and file counts, plus the sums named in ``totals``.

    ``totals`` maps output names to the columns to sum. Empty writes and files are not counted.
    """
    sum_exprs = [
        F.sum(column).alias(output_name) for output_name, column in totals.items()
    ]
    return union_by_name(
        table.read()
        .groupBy(F.col("_metadata.file_path").alias("path"))
        .agg(F.count("*").alias("row_count"), *sum_exprs)
        .agg(
            F.lit(name).alias("table_name"),
            *sums("row_count", *totals),
            F.count_distinct(extract_segment_name("path")).alias("write_count"),
            F.count("*").alias("file_count"),
        )
        for name, table in tables.items()
    ).fillna(0)


def table_sizes(footers: DataFrame) -> DataFrame:
    """Return row count, file count, on-disk size and uncompressed size per table in ``footers``.

    Parquet measures the uncompressed size after dictionary and delta encoding.
    """
    return footers.groupBy("table_name").agg(
        *sums("row_count"),
        F.count("*").alias("file_count"),
        F.sum("file_bytes").alias("bytes_on_disk"),
        F.sum(_sum_chunk_sizes("uncompressed_bytes")).alias("uncompressed_bytes"),
    )


def with_savings(sizes: DataFrame, baseline: str, copies: Sequence[str]) -> DataFrame:
    """Add ``saving_percent`` against ``baseline`` for the tables that are ``copies`` of it."""
    name = F.col("table_name")
    size = F.col("bytes_on_disk")
    baseline_size = F.max(F.when(name == baseline, size)).over(Window.partitionBy())
    saving_percent = F.when(
        name.isin(baseline, *copies), percent("baseline - bytes_on_disk", "baseline")
    )
    return sizes.withColumn("baseline", baseline_size).select(
        *sizes.columns, saving_percent.alias("saving_percent")
    )


def column_sizes(footers: DataFrame) -> DataFrame:
    """Return the value count and byte sizes of each table column, with the total table size."""
    chunks = footers.selectExpr(
        "table_name", "file_bytes", "posexplode(chunks) AS (place, chunk)"
    )
    file_bytes_sql = "sum(file_bytes) FILTER (WHERE place = 0)"
    return (
        chunks.select("*", "chunk.*")
        .groupBy("table_name", "column_name")
        .agg(
            *sums("value_count", "compressed_bytes", "uncompressed_bytes"),
            F.expr(
                f"sum({file_bytes_sql}) OVER (PARTITION BY table_name) AS table_bytes"
            ),
        )
    )


def index_footprint(footers: DataFrame, column: str, column_type: str) -> DataFrame:
    """Return each table's row group count, metadata size and min/max statistics for ``column``.

    ``index_bytes`` is the file size minus column data and framing. It covers the footer, which
    holds row group statistics, and the page indexes, which hold page statistics.
    """
    column_chunks = F.filter("chunks", lambda chunk: chunk["column_name"] == column)
    min_values, max_values = (
        column_chunks[bound].cast(f"array<{column_type}>")
        for bound in ("lowest", "highest")
    )
    metadata_bytes = (
        F.col("file_bytes")
        - _sum_chunk_sizes("compressed_bytes")
        - PARQUET_FRAMING_BYTES
    )
    return footers.groupBy("table_name").agg(
        *sums("row_count"),
        F.min(F.array_min(min_values)).alias("lowest"),
        F.max(F.array_max(max_values)).alias("highest"),
        F.count("*").alias("file_count"),
        *sums("block_count"),
        F.sum(metadata_bytes).alias("index_bytes"),
    )


def file_codecs(
    footers: DataFrame, column: str, delta_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the compression ``codec`` of ``column`` in each ``data_file``.

    ``is_delta`` is true if the file uses delta encoding for all of the ``delta_columns``.
    """
    column_chunks = F.filter("chunks", lambda chunk: chunk["column_name"] == column)
    delta_chunks = F.filter(
        "chunks", lambda chunk: chunk["column_name"].isin(*delta_columns)
    )
    is_delta = F.forall(
        delta_chunks["encodings"],
        lambda encodings: F.array_contains(encodings, DELTA_ENCODING),
    )
    return footers.select(
        "data_file",
        F.get(column_chunks, 0)["codec"].alias("codec"),
        is_delta.alias("is_delta"),
    )


def _sum_chunk_sizes(size_field: str) -> Column:
    return F.expr(f"aggregate(chunks.{size_field}, 0L, (total, size) -> total + size)")
