"""Jobs that write, validate, load and merge exports represented as DataFrames of raw lines."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import union_by_name
from tallyhouse.reports.shop import exports
from tallyhouse.sources.schemas import LONG, SHOP_SCHEMAS, TEXT, schema_of
from tallyhouse.sources.text import BYTE_ORDER_MARK
from tallyhouse.storage.multi_write import write_tables
from tallyhouse.storage.scratch import TemporaryFolder, materialize
from tallyhouse.storage.table import UNSORTED_LAYOUT, RowCountMismatchError, StoredTable
from tallyhouse.streaming.monthly_totals import MonthlyTotals

EXPORT_FILES_SCHEMA = schema_of(file_id=LONG, target=TEXT)
SALES_TABLES = ("shop_orders", "order_items")


def write_export_files(
    lines_df: DataFrame,
    output_dir: str,
    names: Mapping[str, str] | None = None,
    lines_per_part: int = 500_000,
) -> None:
    """Append new export files to ``output_dir`` as ``target=<table>/file=<file_id>``.

    Each file is written as a directory of parts that readers treat as one file, so large files are
    split across tasks. Missing headers are generated from the declared schema. ``names`` maps
    table names to output names. The files must not already exist in ``output_dir``.
    """
    known_df = lines_df.filter(F.col("target").isin(*SHOP_SCHEMAS)).withColumnRenamed(
        "file_id", "file"
    )
    default_header_sql = exports.build_case_by_target(
        SHOP_SCHEMAS, lambda schema: f"'{','.join(schema.names)}'"
    )
    header_sql = (
        f"coalesce(max(line_text) FILTER (WHERE line_no = 1), {default_header_sql})"
    )
    headers_df = known_df.groupBy("target", "file").agg(
        F.expr(header_sql).alias("line_text")
    )
    part_sql = (
        f"format_string('%08d', greatest(line_no, 0) DIV {lines_per_part}) AS part"
    )
    # Readers strip a leading byte order mark from each part, so double it if it belongs to the data.
    has_bom_sql = (
        f"line_no % {lines_per_part} = 0 AND startswith(line_text, '{BYTE_ORDER_MARK}')"
    )
    text_sql = f"if({has_bom_sql}, '{BYTE_ORDER_MARK}', '') || line_text AS line_text"
    parts_df = union_by_name([headers_df, known_df.filter("line_no != 1")]).selectExpr(
        "target", "file", part_sql, "line_no", text_sql
    )
    partition_cols = ["target", "file", "part"]
    (
        (parts_df.replace(dict(names), subset="target") if names else parts_df)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, F.asc_nulls_first("line_no"))
        .drop("line_no")
        .write.partitionBy(partition_cols)
        .mode("append")
        .text(output_dir)
    )


@dataclass(frozen=True)
class ValidatedLoad:
    """Load result: typed tables of valid rows and a quarantine table of rejected lines."""

    tables: dict[str, StoredTable]
    quarantine: StoredTable


def load_with_quarantine(lines_df: DataFrame, output_dir: str) -> ValidatedLoad:
    """Load valid lines into nine typed tables and quarantine the rest with rejection reasons.

    Raises :class:`RowCountMismatchError` if any table's accepted and rejected counts do not add up
    to its number of input data lines.
    """
    spark, validated_df = lines_df.sparkSession, exports.validate_lines(lines_df)
    with TemporaryFolder(spark, "checked_lines") as staging_dir:
        # Stage the results so each line is validated once and each table reads only its partitions.
        validated_df.write.partitionBy("target", "reason").parquet(staging_dir)
        validated_df = (
            spark.read.schema(validated_df.schema)
            .parquet(staging_dir)
            .select(validated_df.columns)
        )
        outputs = {
            name: (exports.parse_valid_rows(validated_df, name), UNSORTED_LAYOUT)
            for name in SHOP_SCHEMAS
        }
        outputs["quarantine"] = (exports.rejected_lines(validated_df), UNSORTED_LAYOUT)
        tables = write_tables(spark, output_dir, outputs)
    quarantine = tables.pop("quarantine")
    load = ValidatedLoad(tables, quarantine)
    _reconcile_row_counts(lines_df, load)
    return load


def _reconcile_row_counts(lines_df: DataFrame, load: ValidatedLoad) -> None:
    data_lines_df = lines_df.filter(
        F.col("target").isin(*load.tables) & (F.col("line_no") != 1)
    )
    signed_count_dfs = [
        data_lines_df.selectExpr("target", "1 AS unaccounted"),
        load.quarantine.read().selectExpr("target", "-1 AS unaccounted"),
        *(
            table.read().selectExpr(f"'{target}' AS target", "-1 AS unaccounted")
            for target, table in load.tables.items()
        ),
    ]
    count_diffs = (
        union_by_name(signed_count_dfs).groupBy("target").sum("unaccounted").collect()
    )
    mismatches = {target: count for target, count in count_diffs if count}
    if mismatches:
        raise RowCountMismatchError(
            f"lines neither accepted nor rejected: {mismatches}"
        )


def upsert_export(
    table: StoredTable, lines_df: DataFrame, target: str, key: str
) -> None:
    """Upsert an export's rows for ``target`` into a stored table, keeping the latest row per key.

    The table is replaced atomically. If it has a ``row_source`` column, that column is set to the
    action this upsert took for each row.
    """
    changes_df = materialize(
        exports.get_latest_changes(lines_df, target, key), "changes"
    )
    table.replace(exports.upsert_changes(table.read(), changes_df, key))


def merge_export(totals: MonthlyTotals, lines_df: DataFrame) -> None:
    """Merge orders and items from an export's new files into the monthly totals.

    Each step's files are recorded in a manifest before they are merged, so the next run completes
    an interrupted step with the same files, and files that were already merged are skipped.
    """
    manifest = StoredTable(
        lines_df.sparkSession, f"{totals.folder}/merged_files", EXPORT_FILES_SCHEMA
    )
    sales_df = lines_df.filter(F.col("target").isin(*SALES_TABLES))

    def merge_step(step: int) -> None:
        step_df = sales_df.join(
            manifest.read_step(step), EXPORT_FILES_SCHEMA.names, "left_semi"
        )
        totals.merge(
            *(exports.parse_shop_table(step_df, name) for name in SALES_TABLES), step
        )

    if manifest.next_step() > totals.next_step():
        merge_step(totals.next_step())
    step = totals.next_step()
    files_df = sales_df.select(EXPORT_FILES_SCHEMA.names).distinct()
    manifest.append(
        files_df.join(manifest.read(), EXPORT_FILES_SCHEMA.names, "left_anti"), step
    )
    merge_step(step)
