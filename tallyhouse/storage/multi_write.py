"""Concurrent writes to multiple tables."""

from collections import defaultdict
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import run_together
from tallyhouse.storage.layout import Layout
from tallyhouse.storage.table import StoredTable


def write_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, tuple[DataFrame, Layout]]
) -> dict[str, StoredTable]:
    """Write each table with its layout to a subdirectory named after the table.

    Only writes with identical options run concurrently. Parquet writers that start together in
    one JVM share encoder settings, so different encodings could otherwise leak between tables.
    """
    writes_by_options = defaultdict(dict)
    for name, (df, layout) in tables.items():
        write = partial(StoredTable.of, df, f"{folder}/{name}", layout)
        writes_by_options[frozenset(layout.options.items())][name] = write
    stored_tables = {}
    for writes in writes_by_options.values():
        stored_tables.update(
            zip(writes, run_together(spark, writes.values()), strict=True)
        )
    return stored_tables
