"""Sales reports that supplement the marts: order values, top sellers and buyer metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import month_label, month_number
from tallyhouse.functions.exact import to_money, percent, ratio
from tallyhouse.functions.sketches import distinct_sketch
from tallyhouse.operators.joins import (
    deduplicate_with_counts,
    shared,
    skew_join,
    union_by_name,
    sums,
    weighted_sums,
)
from tallyhouse.operators.ranking import rank_all, top_n_per_group
from tallyhouse.reports.shop.facts import (
    PURCHASED_AT,
    delivered,
    filter_not_null,
    purchase_month,
    filter_sold_orders,
)


def order_value_by_month(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the average delivered order value by month, with MoM and YoY revenue growth.

    Unlike in the monthly mart, an order counts once, in the month of its earliest purchase time,
    identical item rows are deduplicated, and null amounts are treated as 0.
    """
    order_months = (
        delivered(orders, PURCHASED_AT)
        .groupBy("order_id")
        .agg(F.min(purchase_month()).alias("month"))
    )
    order_values = (
        items.distinct()
        .groupBy("order_id")
        .agg(F.expr("sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS revenue"))
    )
    monthly_totals = (
        order_months.join(order_values, "order_id")
        .groupBy("month")
        .agg(F.count("*").alias("order_count"), *sums("revenue"))
        .withColumn("month_no", month_number("month"))
    )
    return monthly_totals.select(
        month_label("month").alias("year_month"),
        "order_count",
        to_money("revenue").alias("total_revenue"),
        ratio("revenue", "order_count").alias("avg_order_value"),
        _revenue_growth(months_back=1).alias("month_growth_percent"),
        _revenue_growth(months_back=12).alias("year_growth_percent"),
    ).orderBy("year_month")


def _revenue_growth(months_back: int) -> Column:
    """Return the percentage change in revenue from ``months_back`` calendar months earlier.

    Uses a range frame because ``lag`` would skip months without sales.
    """
    window_frame = f"RANGE BETWEEN {months_back} PRECEDING AND {months_back} PRECEDING"
    prior_revenue = f"sum(revenue) OVER (ORDER BY month_no {window_frame})"
    return percent(f"revenue - {prior_revenue}", prior_revenue)


def leading_sellers(
    sellers: DataFrame, items: DataFrame, orders: DataFrame, top: int = 3
) -> DataFrame:
    """Return the sellers ranked up to ``top`` by sales per state, with their share of state sales.

    A seller listed in several states is ranked in each of them using its total sales.
    """
    sold_orders = filter_sold_orders(orders).select("order_id").distinct()
    seller_sales = (
        skew_join(filter_not_null(items, "price"), sold_orders, "order_id", "left_semi")
        .groupBy("seller_id")
        .agg(F.sum("price").alias("sales"))
    )
    sales_with_state = (
        sellers.select("seller_id", "seller_state")
        .distinct()
        .join(seller_sales, "seller_id")
    )
    return top_n_per_group(sales_with_state, "seller_state", "sales", top).select(
        "seller_state",
        "seller_id",
        to_money("sales").alias("sales_value"),
        F.col("rank").alias("state_rank"),
        percent("sales", "group_total").alias("state_share_percent"),
    )


def buyer_concentration(
    orders: DataFrame, customers: DataFrame, items: DataFrame
) -> DataFrame:
    """Rank all buyers by delivered revenue, with cumulative revenue and cumulative share."""
    buyers = shared(_buyer_revenue(orders, customers, items))
    return rank_all(buyers, "revenue").select(
        *buyers.columns,
        F.col("rank").alias("revenue_rank"),
        to_money("running_total").alias("cumulative_revenue"),
        F.col("running_percent").alias("cumulative_share_percent"),
    )


def _buyer_revenue(
    orders: DataFrame, customers: DataFrame, items: DataFrame
) -> DataFrame:
    """``customer_unique_id``, the buyer's distinct orders and their revenue.

    Orders are summed by customer id before they meet the persons recorded under it. That would
    count an order twice if it names two ids of one person, so such orders are kept apart.
    """
    delivered_orders = delivered(orders, "order_id", "customer_id").select(
        "order_id", "customer_id"
    )
    order_values = (
        union_by_name(
            [
                delivered_orders,
                items.selectExpr("order_id", "price + freight_value AS gross"),
            ]
        )
        .groupBy("order_id")
        .agg(
            F.expr("min(customer_id) <> max(customer_id) AS is_shared"), *sums("gross")
        )
    )
    customer_totals = (
        deduplicate_with_counts(delivered_orders, "order_id", "customer_id")
        .join(filter_not_null(order_values, "gross"), "order_id")
        .groupBy("customer_id", F.expr("if(is_shared, order_id, NULL) AS shared_order"))
        .agg(F.count("*").alias("orders"), *weighted_sums("copies", "gross"))
    )
    buyer_lookup = deduplicate_with_counts(
        filter_not_null(customers, "customer_unique_id"),
        "customer_id",
        "customer_unique_id",
    )
    return (
        skew_join(customer_totals, buyer_lookup, "customer_id")
        .groupBy("customer_unique_id")
        .agg(
            F.expr(
                "sum(if(shared_order IS NULL, orders, 0)) + count(DISTINCT shared_order)"
            ).alias("order_count"),
            to_money("sum(gross * copies)").alias("revenue"),
        )
    )


def estimate_state_buyers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct buyer counts for each state.

    Cumulative counts merge the monthly HyperLogLog sketches, which avoids rescanning buyers.
    """
    purchases = deduplicate_with_counts(
        delivered(orders, PURCHASED_AT), "customer_id", purchase_month()
    )
    monthly_sketches = (
        filter_not_null(customers, "customer_unique_id")
        .join(purchases, "customer_id")
        .groupBy("customer_state", "month")
        .agg(
            F.sum("copies").alias("order_rows"),
            distinct_sketch("customer_unique_id").alias("ids"),
        )
    )
    cumulative_sketch = F.hll_union_agg("ids").over(
        Window.partitionBy("customer_state").orderBy("month")
    )
    return monthly_sketches.select(
        F.col("customer_state").alias("state"),
        month_label("month").alias("year_month"),
        "order_rows",
        F.hll_sketch_estimate("ids").alias("approx_customers"),
        F.hll_sketch_estimate(cumulative_sketch).alias("approx_customers_to_date"),
    )
