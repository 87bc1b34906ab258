"""CSV ingestion: read files as numbered lines, parse them into records and cast to a schema.

Spark's CSV reader drops blank lines, cannot distinguish an empty string from a null, provides no
line numbers, and reads a file with multiline fields in a single task. To account for every line,
this module uses the text reader instead. Two dialects are supported:

``raw``
    Every line is a record, and every separator ends a field. Quotes are literal characters,
    and an empty field is an empty string.
``quoted``
    A double-quoted field may contain separators, newlines and escaped (doubled) quotes. Empty
    lines between records are skipped, and an empty field is null.

In both dialects, line 1 is the header, missing fields are null and extra fields are dropped. A
directory named ``file=<anything>`` is treated as one logical file, with its part files
concatenated in path order.
"""

import re
from collections.abc import Sequence
from functools import partial
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.fields import parse_field_sql
from tallyhouse.operators.joins import shared, union_by_name
from tallyhouse.operators.ranking import prefix_sums
from tallyhouse.storage.scratch import materialize

Dialect = Literal["raw", "quoted"]

# Large files are partitioned into bands of this many lines to match quotes in parallel.
LINES_PER_BAND = 100_000

# Matches the contents of a quoted field. Possessive quantifiers avoid stack overflow on long ones.
QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'


def source_file(path: str = "_metadata.file_path") -> Column:
    """Return the logical ``source_file`` for a scanned path, as a normalized URI."""
    normalized_uri = F.regexp_replace(path, "^([a-z0-9]+):///", "$1:/")
    return F.regexp_replace(normalized_uri, "^(.*/file=[^/]+)/.*", "$1").alias(
        "source_file"
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    dialect: Dialect = "raw",
    separator: str = ",",
    header: bool = True,
) -> DataFrame:
    """Read the delimited files at ``path`` with an explicit schema."""
    text_df = spark.read.text(path, recursiveFileLookup=True)
    scan_df = materialize(with_scan_order(with_split_metadata(text_df)), "lines")
    lines = add_line_numbers(scan_df, materialize(describe_splits(scan_df), "splits"))
    if not header:
        lines = lines.withColumn("line_no", F.col("line_no") + 1)
    return parse_lines(
        lines, schema, dialect, separator=separator, file_column="source_file"
    )


def with_split_metadata(text_df: DataFrame) -> DataFrame:
    """Select each ``line_text`` with its physical file path (``part``) and input split offset."""
    return text_df.selectExpr(
        "_metadata.file_path AS part",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )


def with_scan_order(scan_df: DataFrame) -> DataFrame:
    """Add ``scan_order``, which increments by one per line within an input split.

    The values depend on partitioning, so materialize or cache the result before using it.
    """
    return scan_df.withColumn("scan_order", F.monotonically_increasing_id())


def describe_splits(scan_df: DataFrame) -> DataFrame:
    """Return one row per input split, with the offset (``shift``) from scan order to line number."""
    splits = scan_df.groupBy("part", "split_start").agg(
        source_file("part"),
        F.expr("count(*) AS lines"),
        F.expr("max(scan_order) AS last_order"),
    )
    file_window = Window.partitionBy("source_file").orderBy("part", "split_start")
    line_offset = (F.sum("lines").over(file_window) - F.col("last_order")).alias(
        "shift"
    )
    return splits.select("source_file", "part", "split_start", line_offset)


def add_line_numbers(scan_df: DataFrame, splits: DataFrame) -> DataFrame:
    """Add ``source_file`` and a 1-based ``line_no`` within that file, without sorting.

    Materialize ``splits`` first so that Spark knows it is small and avoids shuffling the lines.
    """
    return (
        scan_df.join(splits, ["part", "split_start"])
        .withColumn("line_no", F.expr("scan_order + shift"))
        .drop("part", "split_start", "scan_order", "shift")
    )


def parse_lines(
    lines: DataFrame,
    schema: StructType,
    dialect: Dialect = "raw",
    *,
    keep: Sequence[str] = (),
    separator: str = ",",
    file_column: str = "file_id",
) -> DataFrame:
    """Parse ``line_no`` and ``line_text`` rows into ``schema``. Malformed lines never raise.

    The ``keep`` columns come first in the output. The quoted dialect identifies files by
    ``file_column`` and can keep only that column, because its records may span multiple lines.
    """
    validate_dialect(dialect)
    if dialect == "raw":
        return cast_fields(parse_raw_records(lines, separator), schema, keep)
    return cast_fields(
        parse_quoted_records(lines, file_column, separator), schema, keep
    )


def validate_dialect(dialect: str) -> None:
    """Raise ``ValueError`` if the dialect is not supported."""
    if dialect not in get_args(Dialect):
        raise ValueError(f"unknown dialect {dialect!r}")


def cast_fields(
    records: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast the elements of the ``fields`` array to the columns of ``schema``, by position."""
    cast_exprs = [
        f"{parse_field_sql(f'get(fields, {position})', column.dataType)} AS `{column.name}`"
        for position, column in enumerate(schema)
    ]
    return records.selectExpr(*keep, *cast_exprs)


def parse_raw_records(lines: DataFrame, separator: str = ",") -> DataFrame:
    """Skip the header and split each line into ``fields`` using the raw dialect."""
    fields = F.split("line_text", re.escape(separator))
    # explode() makes Spark split each line once; otherwise a later filter re-splits it per field.
    return lines.filter("line_no != 1").withColumn("fields", F.explode(F.array(fields)))


def parse_quoted_records(
    lines: DataFrame, file_column: str, separator: str = ","
) -> DataFrame:
    """Skip the header and parse quoted-dialect records into ``file_column`` and ``fields``."""
    sep_regex = re.escape(separator)
    field_regex = f'("{QUOTED_TEXT_PATTERN}"|[^{sep_regex}]*+){sep_regex}'
    raw_fields = F.regexp_extract_all(
        F.concat("record", F.lit(separator)), F.lit(field_regex)
    )

    def unquote(text: Column) -> Column:
        inner = F.replace(
            F.substr(text, F.lit(2), F.length(text) - 2), F.lit('""'), F.lit('"')
        )
        is_quoted = text.startswith('"') & text.endswith('"')
        return F.nullif(F.when(is_quoted, inner).otherwise(text), F.lit(""))

    data_lines = lines.filter("line_no != 1").select(
        file_column, "line_no", "line_text"
    )
    spans = _find_multiline_spans(data_lines, file_column, sep_regex)
    records = _merge_multiline_records(data_lines, spans, file_column).filter(
        "record != ''"
    )
    return records.select(file_column, F.transform(raw_fields, unquote).alias("fields"))


def _find_multiline_spans(
    lines: DataFrame, file_column: str, sep_regex: str
) -> DataFrame:
    """Return the ``first_line`` and ``last_line`` of each multiline record.

    An *edge* is a line that could open or close a multiline quoted field; a stray quote, as in
    ``5" nail``, does neither. Opening and closing edges alternate, so the parity of a running count
    classifies them without any task reading the whole file. An edge that can only open or only
    close resets the parity. If the next edge cannot close an opening line, that line is treated as
    a single-line record.
    """
    field_regex = f'(?:"{QUOTED_TEXT_PATTERN}"|[^"{sep_regex}]*+)'
    line = F.col("line_text")
    edges = lines.filter(line.contains('"')).select(
        file_column,
        "line_no",
        F.expr(f"line_no DIV {LINES_PER_BAND} AS band"),
        line.rlike(rf'\A(?:{field_regex}{sep_regex})*+"{QUOTED_TEXT_PATTERN}\z').alias(
            "opens"
        ),
        line.rlike(rf'\A{QUOTED_TEXT_PATTERN}"(?:{sep_regex}{field_regex})*+\z').alias(
            "closes"
        ),
        F.lit(1).alias("edges"),
    )
    edges = shared(edges.filter("opens OR closes").repartition(file_column, "band"))
    prefix_scan = partial(
        prefix_sums, within=[file_column], band=F.col("band"), order="line_no"
    )
    # The lowest bit of the latest hint gives the parity of opening edges from that line onward.
    hint = F.expr(
        "if(opens AND closes, 0, 2 * line_no + (edges_before + int(closes)) % 2)"
    )
    edges_with_hints = prefix_scan(edges, ["edges"]).withColumn("hint", hint)
    return (
        prefix_scan(edges_with_hints, ["hint", "line_no"], maxima=True)
        .filter("closes AND (edges_before + hint_before) % 2 = 1")
        .selectExpr(file_column, "line_no_before AS first_line", "line_no AS last_line")
    )


def _merge_multiline_records(
    lines: DataFrame, spans: DataFrame, file_column: str
) -> DataFrame:
    """Concatenate the lines of each span into one ``record``; other lines are one record each."""
    bands_sql = (
        f"sequence(first_line DIV {LINES_PER_BAND}, last_line DIV {LINES_PER_BAND})"
    )
    span_starts = spans.selectExpr(
        file_column,
        f"explode({bands_sql}) AS band",
        "first_line AS line_no",
        "last_line",
    )
    banded_lines = lines.withColumn("band", F.expr(f"line_no DIV {LINES_PER_BAND}"))
    band_window = Window.partitionBy(file_column, "band").orderBy("line_no")
    labeled = (
        union_by_name([banded_lines, span_starts])
        .withColumn("span", F.max("last_line").over(band_window))
        .filter("last_line IS NULL")
        .withColumn("in_span", F.expr("coalesce(line_no <= span, false)"))
    )
    sorted_lines_sql = "sort_array(collect_list(struct(line_no, line_text))).line_text"
    grouped = labeled.filter("in_span").groupBy(file_column, "span")
    merged = grouped.agg(
        F.expr(rf"array_join({sorted_lines_sql}, '\n') AS record")
    ).drop("span")
    return (
        labeled.filter("NOT in_span")
        .selectExpr(file_column, "line_text AS record")
        .union(merged)
    )
