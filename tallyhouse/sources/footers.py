"""Read Parquet footer metadata on the executors."""

import sys
from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from tallyhouse.operators.joins import union_by_name
from tallyhouse.sources.schemas import LONG, TEXT, schema_of
from tallyhouse.storage.table import StoredTable
from tallyhouse.storage.task_files import resolve_arrow_path

COLUMN_CHUNK_SCHEMA = schema_of(
    column_name=TEXT,
    value_count=LONG,
    compressed_bytes=LONG,
    uncompressed_bytes=LONG,
    lowest=TEXT,
    highest=TEXT,
    codec=TEXT,
    encodings=ArrayType(TEXT),
)
FOOTER_SCHEMA = schema_of(
    table_name=TEXT,
    path=TEXT,
    data_file=TEXT,
    file_bytes=LONG,
    row_count=LONG,
    block_count=LONG,
    chunks=ArrayType(COLUMN_CHUNK_SCHEMA),
)

# Pickle the helpers below by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_footers(tables: Mapping[str, StoredTable]) -> DataFrame:
    """Return one row per live data file, with a ``chunks`` entry for each column of each block.

    A block is a Parquet row group. ``lowest`` and ``highest`` are the min/max statistics, as
    strings. Only footers are read, so the cost scales with file count rather than file size.
    """
    files_df = union_by_name(
        table.list_files(table.live_segments())
        .selectExpr(
            "path",
            "substring_index(path, '/', -1) AS data_file",
            "length AS file_bytes",
        )
        .withColumn("table_name", F.lit(name))
        for name, table in tables.items()
    )
    return files_df.mapInArrow(_describe_files, FOOTER_SCHEMA)


def _describe_files(listings: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(FOOTER_SCHEMA)
    for batch in listings:
        records = [entry | _describe_file(entry["path"]) for entry in batch.to_pylist()]
        yield pa.RecordBatch.from_pylist(records, schema)


def _describe_file(path: str) -> dict:
    file_system, fs_path = resolve_arrow_path(path)
    footer = pq.read_metadata(fs_path, filesystem=file_system)
    row_groups = [footer.row_group(i) for i in range(footer.num_row_groups)]
    chunks = [
        row_group.column(i)
        for row_group in row_groups
        for i in range(row_group.num_columns)
    ]
    # An empty file has no row groups, but its columns should still be reported.
    zero_stats = {"value_count": 0, "compressed_bytes": 0, "uncompressed_bytes": 0}
    empty_columns = [
        {"column_name": name, **zero_stats} for name in footer.schema.names
    ]
    return {
        "row_count": footer.num_rows,
        "block_count": len(row_groups),
        "chunks": [_describe_chunk(chunk) for chunk in chunks] or empty_columns,
    }


def _describe_chunk(chunk: pq.ColumnChunkMetaData) -> dict:
    has_min_max = chunk.is_stats_set and chunk.statistics.has_min_max
    return {
        "column_name": chunk.path_in_schema,
        "value_count": chunk.num_values,
        "compressed_bytes": chunk.total_compressed_size,
        "uncompressed_bytes": chunk.total_uncompressed_size,
        "lowest": str(chunk.statistics.min) if has_min_max else None,
        "highest": str(chunk.statistics.max) if has_min_max else None,
        "codec": chunk.compression,
        "encodings": list(chunk.encodings),
    }
