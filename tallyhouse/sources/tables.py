"""Read input tables from a directory containing one ``<name>.parquet`` per table."""

from collections.abc import Iterable, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.schemas import TABLE_SCHEMAS
from tallyhouse.storage import files

ROW_GROUP_BYTES = 128 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet file or directory with the table's declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def repartition_small_table(df: DataFrame) -> DataFrame:
    """Repartition a small table with few files across all cores before expensive per-row work.

    A scan cannot split a row group, so such a table may use only one core. A table with at least
    one file or full row group per core is returned unchanged, avoiding a shuffle.
    """
    spark, paths = df.sparkSession, df.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    if len(paths) >= parallelism:
        return df
    size_bytes = sum(files.total_bytes(spark, unquote(path)) for path in paths)
    return (
        df.repartition(parallelism)
        if size_bytes < parallelism * ROW_GROUP_BYTES
        else df
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
