"""Predict at purchase time which orders will arrive after their estimated delivery date."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import days_between, timestamp_sql
from tallyhouse.models import classifier
from tallyhouse.operators.joins import skew_join
from tallyhouse.reports.shop.facts import (
    DELIVERED_AT,
    IS_LATE,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    delivered,
    filter_not_null,
)
from tallyhouse.storage.scratch import materialize

# Purchase-time features only. To avoid leakage, never add approval, carrier or delivery times.
FEATURES = {
    "promised_days": "promised_days",
    "customer_state": "customer_state",
    "seller_state": "seller_state",
    "within_state": "customer_state = seller_state",
    "route": "concat(seller_state, '>', customer_state)",
    "seller": "seller_id",
    "items": "least(item_rows, 5)",
    "freight": "floor(2 * log2(1 + freight))",
}


def order_features(
    orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Build one row per order with ``purchased_at``, ``tokens`` and, if delivered, ``is_late``.

    Seller features come from the highest-priced item. Missing customer, seller or item data
    produces no token.
    """
    per_order = (
        filter_not_null(orders, "order_id")
        .groupBy("order_id")
        .agg(
            F.min(PURCHASED_AT).alias("purchased_at"),
            F.min(days_between(ESTIMATED_DELIVERY_AT, PURCHASED_AT)).alias(
                "promised_days"
            ),
            F.min("customer_id").alias("customer_id"),
            F.expr(f"max(int({IS_LATE})) AS is_late"),
        )
    )
    item_stats = items.groupBy("order_id").agg(
        F.expr("count(*) AS item_rows"),
        F.expr("avg(freight_value) AS freight"),
        F.expr("max(struct(price, seller_id)).seller_id AS seller_id"),
    )
    enriched = per_order.join(item_stats, "order_id", "left")
    for dim_df, entity in ((customers, "customer"), (sellers, "seller")):
        state = F.expr(f"min(trim({entity}_state)) AS {entity}_state")
        enriched = skew_join(
            enriched, dim_df.groupBy(f"{entity}_id").agg(state), f"{entity}_id", "left"
        )
    tokens_sql = ", ".join(
        f"concat('{name}=', {expr})" for name, expr in FEATURES.items()
    )
    return enriched.selectExpr(
        "order_id",
        "purchased_at",
        "is_late",
        f"array_compact(array({tokens_sql})) AS tokens",
    )


def backtest(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    cutoff: datetime,
    model_path: str,
) -> DataFrame:
    """Train on delivered orders purchased before ``cutoff``, save the model and score the rest."""
    delivered_orders = delivered(
        orders, PURCHASED_AT, DELIVERED_AT, ESTIMATED_DELIVERY_AT
    )
    examples = materialize(
        order_features(delivered_orders, items, customers, sellers), "order_features"
    )
    is_before_cutoff = F.expr(f"purchased_at < {timestamp_sql(cutoff)}")
    classifier.train(examples.filter(is_before_cutoff), "is_late", model_path)
    test_df = examples.filter(~is_before_cutoff).drop("purchased_at")
    return classifier.score(test_df, model_path, "late_probability")
