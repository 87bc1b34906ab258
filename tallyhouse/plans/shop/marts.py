"""The five data marts, each published as a view of the same name, and their detail rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.joins import union_by_name
from tallyhouse.reports.shop.marts import MARTS, preview_mart
from tallyhouse.reports.shop.order_details import item_details
from tallyhouse.session import run_together
from tallyhouse.sources.tables import read_table, read_tables
from tallyhouse.storage.catalog import publish_view
from tallyhouse.storage.scratch import scratch_folder
from tallyhouse.storage.table import StoredTable


def sales_monthly_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue and freight for delivered orders, with share and running total."""
    return _publish_mart(spark, data_dir, "sales_monthly_analysis")


def state_sales_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customer states by revenue and by distinct buyers."""
    return _publish_mart(spark, data_dir, "state_sales_ranking")


def seller_performance_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, mean price, rank and market share for every active seller."""
    return _publish_mart(spark, data_dir, "seller_performance_analysis")


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery times and delays by purchase month and customer state."""
    return _publish_mart(spark, data_dir, "delivery_performance")


def product_category_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product categories by revenue and by review score."""
    return _publish_mart(spark, data_dir, "product_category_analysis")


def shop_marts_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every mart and return the first ten rows of each view."""
    run_together(
        spark, [partial(_publish_mart, spark, data_dir, name) for name in MARTS]
    )
    return union_by_name(preview_mart(spark, name, top=10) for name in MARTS)


def order_item_detail_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the order item details underlying the marts as one denormalized table."""
    tables = read_tables(
        spark,
        data_dir,
        "order_items",
        "shop_orders",
        "order_reviews",
        "customers",
        "sellers",
        "products",
        "product_category_translation",
    )
    return StoredTable.of(
        item_details(*tables), scratch_folder(spark, "item_details")
    ).read()


def _publish_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return publish_view(MARTS[name].over(partial(read_table, spark, data_dir)), name)
