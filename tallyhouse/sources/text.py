"""Read and write UTF-8 text files: lines, tab-separated word counts and single values."""

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.schemas import TEXT, schema_of
from tallyhouse.storage import files
from tallyhouse.storage.scratch import unique_name

log = logging.getLogger(__name__)

# A managed output directory contains only this empty marker file and the files that Spark writes.
OUTPUT_MARKER = "_TALLYHOUSE"
OUTPUT_FILE_PATTERN = re.compile(
    rf"{OUTPUT_MARKER}|_SUCCESS|part-\d+-[0-9a-f-]+\.txt|\..*\.crc"
)

LINES_SCHEMA = schema_of(line=TEXT)
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
ROWS_PER_PARTITION = 2**33


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, directory or glob as one row per ``line``."""
    return spark.read.schema(LINES_SCHEMA).text(path)


def write_lines(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write a single-column DataFrame to a directory of unquoted text files, skipping nulls.

    Raises ``FileExistsError`` if ``path`` exists, unless ``replace`` is set and ``path`` is an
    empty directory or contains only previous output of this function. The previous output stays
    readable until the new one is complete, and is then moved to a hidden sibling directory.
    """
    spark = df.sparkSession
    lines = _escape_leading_bom(df.toDF("line").filter("line IS NOT NULL"))
    if not files.exists(spark, path):
        _write_folder(lines, path)
        return
    if not replace:
        raise FileExistsError(f"{path} exists already")
    if not _is_managed_output(spark, path):
        raise FileExistsError(f"{path} holds files that are not an earlier output")

    parent, _, name = files.qualify_path(spark, path).rpartition("/")
    staging, backup = (
        f"{parent}/.{name}.{unique_name(state)}" for state in ("new", "replaced")
    )
    _write_folder(lines, staging)
    files.move(spark, path, backup)
    files.move(spark, staging, path)
    log.info("the earlier output is now %s", backup)


def _write_folder(lines: DataFrame, path: str) -> None:
    lines.write.text(path)
    files.create_marker(lines.sparkSession, f"{path}/{OUTPUT_MARKER}")


def _is_managed_output(spark: SparkSession, path: str) -> bool:
    if not files.is_folder(spark, path):
        return False
    names = files.list_names(spark, path)
    return (
        not names
        or OUTPUT_MARKER in names
        and all(map(OUTPUT_FILE_PATTERN.fullmatch, names))
    )


def _escape_leading_bom(lines: DataFrame) -> DataFrame:
    """Double a byte order mark (BOM) at the start of a file's data, since readers strip one."""
    is_first_row = F.monotonically_increasing_id() % ROWS_PER_PARTITION == 0
    extra_bom = F.when(
        is_first_row & F.col("line").startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    )
    # Without explode(), Spark would assign IDs to literal rows before partitioning them into files.
    exploded_df = lines.selectExpr("explode(array(line)) AS line")
    return exploded_df.select(F.concat_ws("", extra_bom, "line").alias("line"))


def write_counts(counts: DataFrame, path: str, replace: bool = False) -> None:
    """Write ``word`` and ``cnt`` as tab-separated lines."""
    write_lines(counts.select(F.concat_ws("\t", "word", "cnt")), path, replace)


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read ``word`` and ``cnt`` from tab-separated lines."""
    fields = read_lines(spark, path).select(F.split("line", "\t").alias("fields"))
    return fields.selectExpr("fields[0] AS word", "bigint(fields[1]) AS cnt")


def write_value(
    spark: SparkSession, value: object, path: str, replace: bool = False
) -> None:
    """Write a single value as a one-line text file."""
    write_lines(
        spark.range(1, numPartitions=1).select(F.lit(str(value))), path, replace
    )
