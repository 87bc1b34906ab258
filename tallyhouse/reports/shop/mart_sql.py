"""Spark SQL definitions of the five shop marts, shared by the DataFrame API and database views.

Each function returns a statement with a ``{placeholder}`` per shop table; ``marts.py`` documents
the results. Tables are pre-aggregated to distinct keys with a row count (``copies``) before they
are joined. Null-safe equality (``<=>``) is used where adaptive query execution must be able to
split a skewed join. Both techniques are explained in ``operators/joins.py``.
"""

from tallyhouse.functions.exact import to_money_sql, percent_sql, ratio_sql
from tallyhouse.operators.ranking import band_sql, rank_sql
from tallyhouse.reports.shop.facts import (
    DELIVERED_AT,
    IS_LATE,
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    SOLD_STATUSES,
)

PURCHASE_MONTH = f"trunc(date({PURCHASED_AT}), 'month')"


def monthly_sales(threshold: int = 10) -> str:
    """Return the SQL for revenue by purchase month."""
    return f"""
        WITH placed AS (
            SELECT order_id, {PURCHASE_MONTH} AS month, count(*) AS copies
            FROM {{shop_orders}}
            WHERE order_status = 'delivered' AND {PURCHASED_AT} IS NOT NULL
            GROUP BY ALL
        ),
        amounts AS (
            SELECT order_id, count(*) AS items, sum(price + freight_value) AS gross,
                   sum(freight_value) AS freight
            FROM {{order_items}}
            GROUP BY ALL
        ),
        months AS (
            SELECT month, {_weighted_sums_sql("copies", "items", "gross", "freight")}
            FROM placed JOIN amounts USING (order_id)
            GROUP BY ALL
        )
        SELECT date_format(month, 'yyyy-MM') AS year_month,
               items AS total_orders,
               {to_money_sql("gross")} AS total_revenue,
               {ratio_sql("gross", "items")} AS avg_order_value,
               {to_money_sql("freight")} AS total_freight,
               {percent_sql("gross", "sum(gross) OVER ()")} AS revenue_percentage,
               {to_money_sql("sum(gross) OVER (ORDER BY month)")} AS cumulative_revenue
        FROM months
        WHERE items > {threshold:d}
        ORDER BY year_month"""


def state_ranking(threshold: int = 50) -> str:
    """Return the SQL for revenue and buyer counts by customer state.

    Each side of the customer join has two grouping levels, one to count orders and one to count
    buyers. This avoids a many-to-many join between the orders and buyers of a ``customer_id``.
    """
    return f"""
        WITH placed AS (
            SELECT order_id, customer_id, count(*) AS copies
            FROM {{shop_orders}}
            WHERE order_status = 'delivered' AND customer_id IS NOT NULL
            GROUP BY ALL
        ),
        amounts AS (
            SELECT order_id, sum(price + freight_value) AS gross,
                   count(price + freight_value) AS items
            FROM {{order_items}}
            GROUP BY ALL
        ),
        purchases AS (
            SELECT customer_id, grouping(order_id) = 1 AS counts_buyers, order_id,
                   {_weighted_sums_sql("copies", "gross", "items")}
            FROM placed JOIN amounts USING (order_id)
            GROUP BY customer_id, ROLLUP (order_id)
        ),
        residents AS (
            SELECT customer_id, grouping(customer_unique_id) = 0 AS counts_buyers,
                   customer_state, customer_unique_id, count(*) AS copies
            FROM {{customers}}
            WHERE customer_id IS NOT NULL
            GROUP BY customer_id, customer_state, ROLLUP (customer_unique_id)
        ),
        orders_and_buyers AS (
            SELECT customer_state, order_id, customer_unique_id,
                   {_weighted_sums_sql("if(counts_buyers, NULL, copies)", "gross", "items")}
            FROM purchases JOIN residents USING (customer_id, counts_buyers)
            GROUP BY ALL
        ),
        states AS (
            SELECT customer_state AS state, count(order_id) AS total_orders,
                   count(customer_unique_id) AS unique_customers,
                   sum(gross) AS gross, sum(items) AS items
            FROM orders_and_buyers
            GROUP BY ALL
        )
        SELECT state, total_orders, unique_customers,
               {to_money_sql("gross")} AS total_revenue,
               {ratio_sql("gross", "items")} AS avg_order_value,
               {rank_sql("gross")} AS revenue_rank,
               {rank_sql("unique_customers")} AS customer_rank,
               {percent_sql("gross", "sum(gross) OVER ()")} AS revenue_share_percent
        FROM states
        WHERE total_orders > {threshold:d}
        ORDER BY revenue_rank, state"""


def seller_performance(threshold: int = 5) -> str:
    """Return the SQL for sales by seller, ranked in bands so only band totals use a global window."""
    return f"""
        WITH sold AS (
            SELECT order_id, count(*) AS copies
            FROM {{shop_orders}}
            WHERE order_status IN {SOLD_STATUSES}
            GROUP BY ALL
        ),
        amounts AS (
            SELECT seller_id, order_id, count(order_item_id) AS items, sum(price) AS sales,
                   count(price) AS prices, sum(freight_value) AS freight
            FROM {{order_items}}
            GROUP BY ALL
        ),
        active AS (
            SELECT seller_id, count(*) AS orders_handled,
                   {_weighted_sums_sql("copies", "items", "sales", "prices", "freight")}
            FROM amounts JOIN sold USING (order_id)
            GROUP BY ALL
            HAVING count(*) > {threshold:d}
        ),
        addresses AS (
            SELECT seller_id, seller_city, seller_state, count(*) AS copies
            FROM {{sellers}}
            GROUP BY ALL
        ),
        listed AS (
            SELECT seller_id, seller_city, seller_state, orders_handled,
                   items * copies AS total_items_sold,
                   {to_money_sql("sales * copies")} AS total_sales_value,
                   {ratio_sql("sales", "prices")} AS avg_item_price,
                   {to_money_sql("freight * copies")} AS total_freight_earned,
                   {band_sql("sales * copies")} AS band
            FROM addresses JOIN active USING (seller_id)
        ),
        -- The generator lets both readers share all earlier shuffles, as joins.shared does.
        banded AS (SELECT inline(array(struct(*))) FROM listed),
        bands AS (
            SELECT band, sum(count(*)) OVER (ORDER BY band) - count(*) AS ahead,
                   sum(sum(total_sales_value)) OVER () AS market
            FROM banded
            GROUP BY band
        )
        SELECT * EXCEPT (band, ahead, market),
               ahead + {rank_sql("total_sales_value", "band")} AS sales_rank,
               {percent_sql("total_sales_value", "market")} AS market_share_percent
        FROM banded JOIN bands USING (band)
        ORDER BY sales_rank, seller_id"""


def delivery_times(threshold: int = 10, correct_sign: bool = False) -> str:
    """Return the SQL for delivery times and delays by purchase month and customer state."""
    days_early = f"datediff(date({ESTIMATED_DELIVERY_AT}), date({DELIVERED_AT}))"
    return f"""
        WITH deliveries AS (
            SELECT customer_id, {PURCHASE_MONTH} AS month, count(*) AS orders,
                   sum(datediff(date({DELIVERED_AT}), date({PURCHASED_AT}))) AS days,
                   sum({"-" if correct_sign else ""}{days_early}) AS delay,
                   count_if({IS_LATE}) AS late
            FROM {{shop_orders}}
            WHERE order_status = 'delivered' AND {PURCHASED_AT} IS NOT NULL
              AND {DELIVERED_AT} IS NOT NULL AND {ESTIMATED_DELIVERY_AT} IS NOT NULL
            GROUP BY ALL
        ),
        residents AS (
            SELECT customer_id, customer_state, count(*) AS copies FROM {{customers}} GROUP BY ALL
        ),
        totals AS (
            SELECT month, customer_state, {_weighted_sums_sql("copies", "orders", "days", "delay", "late")}
            FROM deliveries JOIN residents USING (customer_id)
            GROUP BY ALL
        )
        SELECT date_format(month, 'yyyy-MM') AS purchase_month,
               customer_state,
               {ratio_sql("days", "orders", places=1)} AS avg_delivery_days,
               {ratio_sql("delay", "orders", places=1)} AS avg_delivery_delay_days,
               late AS delayed_orders_count,
               orders AS total_orders,
               {percent_sql("late", "orders")} AS delay_percentage,
               CASE WHEN delay > 0 THEN 'Delayed' WHEN delay = 0 THEN 'On Time' ELSE 'Early' END
                   AS delivery_status
        FROM totals
        WHERE orders > {threshold:d}
        ORDER BY purchase_month, delay_percentage DESC, customer_state"""


def category_performance(threshold: int = 10, unreviewed_first: bool = False) -> str:
    """Return the SQL for revenue and review scores by category.

    Orders and their reviews are combined with a union and a single aggregation.
    """
    review_measures = ("score_sum", "scores", "lowest_scores", "review_ids")
    mean_score = "try_divide(score_sum, scores)"
    return f"""
        WITH order_rows AS (
            SELECT order_id, true AS is_order, NULL AS review_id, NULL AS review_score
            FROM {{shop_orders}}
            WHERE order_status = 'delivered'
            UNION ALL
            SELECT order_id, false, review_id, review_score FROM {{order_reviews}}
        ),
        reviewed AS (
            SELECT order_id, count_if(is_order) AS copies, count_if(NOT is_order) AS reviews,
                   sum(review_score) AS score_sum, count(review_score) AS scores,
                   count_if(review_score = 1) AS lowest_scores, count(review_id) AS review_ids
            FROM order_rows
            WHERE order_id IS NOT NULL
            GROUP BY ALL
            HAVING copies > 0
        ),
        sales AS (
            SELECT order_id, product_id, 1 AS items, price AS revenue,
                   int(price IS NOT NULL) AS prices
            FROM {{order_items}}
        ),
        per_product AS (
            SELECT product_id,
                   {_weighted_sums_sql("copies * greatest(reviews, 1)", "items", "revenue", "prices")},
                   {_weighted_sums_sql("copies", *review_measures)}
            FROM sales JOIN reviewed ON sales.order_id <=> reviewed.order_id
            GROUP BY ALL
        ),
        names AS (
            SELECT product_category_name AS original, product_category_name_english AS english,
                   count(*) AS translations
            FROM {{product_category_translation}}
            GROUP BY ALL
        ),
        named AS (
            SELECT product_id, coalesce(english, product_category_name) AS category_name,
                   sum(coalesce(translations, 1)) AS copies
            FROM {{products}} LEFT JOIN names ON product_category_name <=> original
            WHERE product_category_name IS NOT NULL
            GROUP BY ALL
        ),
        categories AS (
            SELECT category_name,
                   {_weighted_sums_sql("copies", "items", "revenue", "prices", *review_measures)}
            FROM per_product JOIN named USING (product_id)
            GROUP BY ALL
        )
        SELECT category_name,
               items AS total_orders,
               {to_money_sql("revenue")} AS category_revenue,
               {ratio_sql("revenue", "prices")} AS avg_item_price,
               {ratio_sql("score_sum", "scores")} AS avg_review_score,
               zeroifnull({percent_sql("lowest_scores", "review_ids")}) AS low_score_percentage,
               {rank_sql("revenue")} AS revenue_rank,
               {rank_sql(mean_score, nulls_first=unreviewed_first)} AS satisfaction_rank
        FROM categories
        WHERE items > {threshold:d}
        ORDER BY revenue_rank, category_name"""


def _weighted_sums_sql(weight: str, *measures: str) -> str:
    return ", ".join(
        f"sum({measure} * ({weight})) AS {measure}" for measure in measures
    )
