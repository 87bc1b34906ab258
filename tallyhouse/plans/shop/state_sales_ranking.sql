WITH states AS (
    SELECT customer_state AS state,
           count(DISTINCT order_id) AS total_orders,
           count(DISTINCT customer_unique_id) AS unique_customers,
           sum(price + freight_value) AS gross,
           (gross * 100)::HUGEINT AS cents,
           nullif(count(price + freight_value), 0) AS priced
    FROM shop_orders JOIN customers USING (customer_id) JOIN order_items USING (order_id)
    WHERE order_status = 'delivered'
    GROUP BY state
)
SELECT state, total_orders, unique_customers,
       gross AS total_revenue,
       ((cents * 10 // priced)::BIGINT * 0.001)::DECIMAL(38, 2) AS avg_order_value,
       rank() OVER (ORDER BY gross DESC NULLS LAST) AS revenue_rank,
       rank() OVER (ORDER BY unique_customers DESC) AS customer_rank,
       ((cents * 100000 // nullif(sum(cents) OVER (), 0))::BIGINT * 0.001)::DECIMAL(38, 2)
           AS revenue_share_percent
FROM states
WHERE total_orders > 50
