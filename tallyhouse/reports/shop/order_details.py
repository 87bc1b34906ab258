"""The marts' source tables joined into one denormalized table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_label
from tallyhouse.operators.joins import skew_join
from tallyhouse.reports.shop.facts import purchase_month


def item_details(
    items: DataFrame,
    orders: DataFrame,
    reviews: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    translations: DataFrame,
) -> DataFrame:
    """Enrich order items with purchase month, customer and seller state, category and reviews.

    Items without a matching order are dropped; the other joins leave unmatched columns null.
    Nothing is deduplicated: an item appears once for each combination of matching rows.
    """
    source_col = "product_category_name"
    english_col = "product_category_name_english"
    categories = skew_join(products, translations, source_col, "left").select(
        "product_id", F.coalesce(english_col, source_col).alias("category_name")
    )
    enriched_items = skew_join(items, categories, "product_id", "left")
    enriched_items = skew_join(enriched_items, sellers, "seller_id", "left")
    enriched_orders = skew_join(orders, reviews, "order_id", "left")
    enriched_orders = skew_join(enriched_orders, customers, "customer_id", "left")
    return skew_join(enriched_items, enriched_orders, "order_id").select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        "freight_value",
        "order_status",
        month_label(purchase_month()).alias("purchase_month"),
        "customer_state",
        "seller_state",
        "category_name",
        "review_id",
        "review_score",
    )
