WITH buyers AS (
    SELECT customer_unique_id,
           count(DISTINCT order_id) AS order_count,
           sum(price + freight_value) AS revenue,
           (revenue * 100)::HUGEINT AS cents
    FROM shop_orders JOIN customers USING (customer_id) JOIN order_items USING (order_id)
    WHERE order_status = 'delivered'
      AND customer_unique_id IS NOT NULL
      AND price + freight_value IS NOT NULL
    GROUP BY customer_unique_id
)
SELECT customer_unique_id, order_count, revenue,
       rank() OVER down AS revenue_rank,
       sum(revenue) OVER down AS cumulative_revenue,
       ((sum(cents) OVER down * 10000000 // nullif(sum(cents) OVER (), 0))::BIGINT * 0.00001)
           ::DECIMAL(38, 4) AS cumulative_share_percent
FROM buyers
WINDOW down AS (ORDER BY revenue DESC)
