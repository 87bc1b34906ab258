"""Definitions and per-order aggregates shared by several shop reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_start
from tallyhouse.operators.joins import deduplicate_with_counts, skew_join, weighted_sums

PURCHASED_AT = "order_purchase_timestamp"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"

# The estimated date is stored as midnight, so a delivery later that same day counts as late.
IS_LATE = f"{DELIVERED_AT} > {ESTIMATED_DELIVERY_AT}"

# Order statuses that count as a sale for the seller.
SOLD_STATUSES = ("delivered", "shipped")


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, the filter is pushed down."""
    return df.filter(
        " AND ".join(f"{column} IS NOT NULL" for column in columns) or "true"
    )


def delivered(orders: DataFrame, *required_columns: str) -> DataFrame:
    """Return orders whose status is exactly ``delivered``, with non-null ``required_columns``."""
    return filter_not_null(
        orders.filter("order_status = 'delivered'"), *required_columns
    )


def filter_sold_orders(orders: DataFrame) -> DataFrame:
    """Return orders that have been shipped or delivered."""
    return orders.filter(F.col("order_status").isin(*SOLD_STATUSES))


def purchase_month() -> Column:
    """Return the first day of the purchase month, aliased as ``month``."""
    return month_start(PURCHASED_AT).alias("month")


def delivered_order_months(orders: DataFrame) -> DataFrame:
    """Deduplicate delivered orders by ``order_id`` and ``month``, with row counts in ``copies``."""
    return deduplicate_with_counts(
        delivered(orders, "order_id", PURCHASED_AT), "order_id", purchase_month()
    )


def order_item_totals(items: DataFrame) -> DataFrame:
    """Compute ``item_rows``, ``gross``, ``gross_rows`` and ``freight`` for each order.

    ``gross`` sums price plus freight where both are non-null; ``gross_rows`` counts those rows.
    """
    return (
        filter_not_null(items, "order_id")
        .groupBy("order_id")
        .agg(
            F.expr("count(*) AS item_rows"),
            F.expr("sum(price + freight_value) AS gross"),
            F.expr("count(price + freight_value) AS gross_rows"),
            F.expr("sum(freight_value) AS freight"),
        )
    )


def monthly_item_totals(order_months: DataFrame, item_totals: DataFrame) -> DataFrame:
    """Sum ``item_rows``, ``gross`` and ``freight`` by month, weighted by each order's row count.

    The arguments come from :func:`delivered_order_months` and :func:`order_item_totals`.
    """
    return (
        order_months.join(item_totals, "order_id")
        .groupBy("month")
        .agg(*weighted_sums("copies", "item_rows", "gross", "freight"))
    )


def order_categories(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``order_id`` and untranslated ``category_name``."""
    categories = (
        filter_not_null(products, "product_category_name")
        .selectExpr("product_id", "product_category_name AS category_name")
        .distinct()
    )
    order_products = filter_not_null(items, "order_id").select("order_id", "product_id")
    return (
        skew_join(order_products, categories, "product_id")
        .drop("product_id")
        .distinct()
    )
