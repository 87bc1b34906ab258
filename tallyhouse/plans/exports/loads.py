"""Plans that load the CSV export into new tables or merge it into existing ones."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs.exports import (
    load_with_quarantine,
    merge_export,
    upsert_export,
    write_export_files,
)
from tallyhouse.jobs.warehouse import AUDIT_TABLE, ShopWarehouse, refresh_shop
from tallyhouse.operators.joins import union_by_name
from tallyhouse.reports.shop.exports import parse_shop_table
from tallyhouse.reports.shop.marts import MARTS, digest
from tallyhouse.sources.schemas import SHOP_SCHEMAS
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.storage.catalog import publish_view
from tallyhouse.storage.scratch import (
    TemporaryFolder,
    materialize,
    scratch_folder,
    unique_name,
)
from tallyhouse.storage.table import StoredTable
from tallyhouse.streaming.monthly_totals import MonthlyTotals

FILE_ID_EXPR = "bigint(substring_index(source_file, '/file=', -1)) AS file_id"


def shop_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export files into nine typed tables, publish previews and return row counts."""
    warehouse = _create_warehouse(spark)
    with _stage_export_files(spark, data_dir) as landing_dir:
        warehouse.load(landing_dir, line_ending="\n")
    for name, preview_df in warehouse.previews(rows=5).items():
        publish_view(preview_df, f"{name}_preview")
    return warehouse.row_counts()


def stream_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the export files into their tables in two batches and return the audit records."""
    lines_df = read_table(spark, data_dir, "csv_lines")
    warehouse = _create_warehouse(spark)
    with TemporaryFolder(spark, "export") as landing_dir:
        for batch_index in range(2):
            write_export_files(
                lines_df.filter(f"pmod(hash(file_id), 2) = {batch_index}"), landing_dir
            )
            warehouse.load(landing_dir, line_ending="\n")
    return warehouse.table(AUDIT_TABLE).selectExpr(
        FILE_ID_EXPR, "target", "row_count", "complete_rows"
    )


def csv_named_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load payment files whose names match no table: one by explicit path, the rest by alias."""
    table_name = "order_payments"
    alias = "card_ledger"
    lines_df = read_table(spark, data_dir, "csv_lines")
    warehouse = _create_warehouse(spark)
    (first_file_id,) = (
        lines_df.filter(F.col("target") == table_name).agg(F.min("file_id")).first()
    )
    with TemporaryFolder(spark, "export") as landing_dir:
        write_export_files(lines_df, landing_dir, names={table_name: alias})
        warehouse.load(landing_dir, line_ending="\n")
        publish_view(warehouse.unmatched_files(), "unmatched_files")
        if first_file_id is not None:
            path = f"{landing_dir}/target={alias}/file={first_file_id}"
            warehouse.load_file(path, table_name, line_ending="\n")
        (explicit_load_no,) = warehouse.table(AUDIT_TABLE).agg(F.max("load_no")).first()
        warehouse.load(landing_dir, aliases={alias: table_name}, line_ending="\n")
    loaded_by = (
        F.when(F.col("load_no") == explicit_load_no, "name")
        .otherwise("mapping")
        .alias("loaded_by")
    )
    payments_df = spark.table(f"{warehouse.database}.{table_name}")
    return payments_df.select(
        F.expr(FILE_ID_EXPR), *SHOP_SCHEMAS[table_name].names, loaded_by
    )


def shop_marts_live_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define the marts once as database views and query them before and after a later load."""
    warehouse = _create_warehouse(spark)
    input_tables = {name for mart in MARTS.values() for name in mart.inputs}
    warehouse.start_from(
        {name: read_table(spark, data_dir, name) for name in input_tables}
    )
    warehouse.publish_marts()

    def read_views(stage: str) -> DataFrame:
        views = {
            name: spark.sql(f"SELECT * FROM {warehouse.database}.{name}")
            for name in MARTS
        }
        return digest(views).select(F.lit(stage).alias("stage"), "*")

    before_df = materialize(read_views("before"), "marts_before")
    with _stage_export_files(spark, data_dir) as landing_dir:
        warehouse.load(landing_dir, line_ending="\n")
    return union_by_name([before_df, read_views("after")])


def shop_csv_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the shop pipeline from CSV files to published marts and return a digest of their rows."""
    database = unique_name("shop")
    location = scratch_folder(spark, "shop")
    with _stage_export_files(spark, data_dir) as landing_dir:
        warehouse = refresh_shop(
            spark, landing_dir, database, location, line_ending="\n"
        )
    return digest({name: warehouse.table(name) for name in MARTS})


def csv_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only valid lines and return the quarantined lines with their rejection reasons."""
    lines_df = read_table(spark, data_dir, "csv_lines").select(
        "file_id", "line_no", "target", "line_text"
    )
    return load_with_quarantine(
        lines_df, scratch_folder(spark, "checked_load")
    ).quarantine.read()


def csv_reviews_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the review files with quote-aware parsing so that comments are not split."""
    lines_df = read_table(spark, data_dir, "csv_lines")
    reviews_df = parse_shop_table(lines_df, "order_reviews", "quoted", keep=["file_id"])
    return StoredTable.of(reviews_df, scratch_folder(spark, "order_reviews")).read()


def orders_upsert_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export into the orders table by ``order_id``."""
    orders_df, lines_df = read_tables(spark, data_dir, "shop_orders", "csv_lines")
    existing_df = orders_df.withColumn("row_source", F.lit("kept"))
    table = StoredTable.of(existing_df, scratch_folder(spark, "shop_orders"))
    upsert_export(table, lines_df, "shop_orders", key="order_id")
    return table.read()


def monthly_sales_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sales totals, then update them incrementally from the export."""
    orders_df, items_df, lines_df = read_tables(
        spark, data_dir, "shop_orders", "order_items", "csv_lines"
    )
    totals = MonthlyTotals(spark, scratch_folder(spark, "monthly_totals"))
    totals.merge(orders_df, items_df, step=0)
    merge_export(totals, lines_df)
    return totals.read().drop("total_freight")


@contextmanager
def _stage_export_files(spark: SparkSession, data_dir: str) -> Iterator[str]:
    with TemporaryFolder(spark, "export") as landing_dir:
        write_export_files(read_table(spark, data_dir, "csv_lines"), landing_dir)
        yield landing_dir


def _create_warehouse(spark: SparkSession) -> ShopWarehouse:
    return ShopWarehouse(spark, unique_name("shop"), scratch_folder(spark, "shop"))
