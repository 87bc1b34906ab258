-- Quotients are cut to whole thousandths in integers, so that the final cast rounds exactly once.
WITH months AS (
    SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month,
           count(*) AS pairs,
           sum(price + freight_value) AS gross,
           (gross * 100)::HUGEINT AS cents,
           sum(freight_value) AS freight
    FROM shop_orders JOIN order_items USING (order_id)
    WHERE order_status = 'delivered'
    GROUP BY year_month
)
SELECT year_month,
       pairs AS total_orders,
       gross AS total_revenue,
       ((cents * 10 // pairs)::BIGINT * 0.001)::DECIMAL(38, 2) AS avg_order_value,
       freight AS total_freight,
       ((cents * 100000 // nullif(sum(cents) OVER (), 0))::BIGINT * 0.001)::DECIMAL(38, 2)
           AS revenue_percentage,
       sum(gross) OVER (ORDER BY year_month) AS cumulative_revenue
FROM months
WHERE year_month IS NOT NULL AND pairs > 10
