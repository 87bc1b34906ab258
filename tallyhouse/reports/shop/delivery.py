"""Delivery reports. Throughout this module, a positive delay in days means a late delivery."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import days_between
from tallyhouse.functions.exact import percent, ratio
from tallyhouse.operators.joins import deduplicate_with_counts, skew_join, weighted_sums
from tallyhouse.operators.ranking import summary_rank
from tallyhouse.reports.shop.facts import (
    DELIVERED_AT,
    IS_LATE,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    delivered,
)


def route_lateness(
    orders: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    customers: DataFrame,
    threshold: int = 10,
) -> DataFrame:
    """Rank routes from seller state to customer state by late shipment rate.

    A shipment is one delivery of one order over one route, regardless of item count or duplicate
    rows. Routes with ``threshold`` shipments or fewer are excluded.
    """
    customer_states = customers.select("customer_id", "customer_state").distinct()
    seller_states = sellers.select("seller_id", "seller_state").distinct()
    deliveries = (
        skew_join(
            delivered(orders, DELIVERED_AT, ESTIMATED_DELIVERY_AT),
            customer_states,
            "customer_id",
        )
        .select("order_id", "customer_state", DELIVERED_AT, ESTIMATED_DELIVERY_AT)
        .distinct()
    )
    origins = (
        skew_join(items, seller_states, "seller_id")
        .select("order_id", "seller_state")
        .distinct()
    )
    route_stats = (
        deliveries.join(origins, "order_id")
        .groupBy("seller_state", "customer_state")
        .agg(
            F.count("*").alias("shipments"),
            F.count_if(F.expr(IS_LATE)).alias("late_shipments"),
            F.sum(days_between(DELIVERED_AT, ESTIMATED_DELIVERY_AT)).alias("days_late"),
        )
    )
    return route_stats.filter(F.col("shipments") > threshold).select(
        "seller_state",
        "customer_state",
        "shipments",
        "late_shipments",
        percent("late_shipments", "shipments").alias("late_percentage"),
        ratio("days_late", "shipments").alias("avg_days_late"),
        summary_rank("late_shipments / shipments").alias("lateness_rank"),
    )


def delivery_day_quantiles(
    orders: DataFrame, customers: DataFrame, threshold: int = 10
) -> DataFrame:
    """Compute the median and 90th percentile of days from purchase to delivery by customer state.

    Whole-day durations have low cardinality, so a histogram is as compact as a quantile sketch
    and gives exact results. States with ``threshold`` orders or fewer are excluded.
    """
    delivery_days = days_between(DELIVERED_AT, PURCHASED_AT).alias("days")
    deliveries = delivered(orders, PURCHASED_AT, DELIVERED_AT)
    order_counts = deduplicate_with_counts(
        deliveries, "customer_id", delivery_days, name="orders"
    )
    histogram = (
        order_counts.join(
            deduplicate_with_counts(customers, "customer_id", "customer_state"),
            "customer_id",
        )
        .groupBy("customer_state", "days")
        .agg(*weighted_sums("copies", "orders"))
    )
    state_window = Window.partitionBy("customer_state")
    cumulative_share = F.sum("orders").over(state_window.orderBy("days")) / F.sum(
        "orders"
    ).over(state_window)
    return (
        histogram.withColumn("covered", cumulative_share)
        .groupBy("customer_state")
        .agg(
            F.expr("sum(orders) AS total_orders"),
            F.expr("min(days) FILTER (WHERE covered >= 0.5) AS p50_days"),
            F.expr("min(days) FILTER (WHERE covered >= 0.9) AS p90_days"),
        )
        .filter(F.col("total_orders") > threshold)
    )
