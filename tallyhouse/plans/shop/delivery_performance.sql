WITH deliveries AS (
    SELECT strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month,
           customer_state,
           order_delivered_customer_date::DATE - order_purchase_timestamp::DATE AS days_taken,
           order_estimated_delivery_date::DATE - order_delivered_customer_date::DATE AS days_early,
           order_delivered_customer_date > order_estimated_delivery_date AS is_late
    FROM shop_orders JOIN customers USING (customer_id)
    WHERE order_status = 'delivered'
)
SELECT purchase_month, customer_state,
       ((sum(days_taken) * 100 // count(*))::BIGINT * 0.01)::DECIMAL(38, 1) AS avg_delivery_days,
       ((sum(days_early) * 100 // count(*))::BIGINT * 0.01)::DECIMAL(38, 1)
           AS avg_delivery_delay_days,
       count(*) FILTER (is_late) AS delayed_orders_count,
       count(*) AS total_orders,
       ((delayed_orders_count * 100000 // total_orders) * 0.001)::DECIMAL(38, 2)
           AS delay_percentage,
       ['Early', 'On Time', 'Delayed'][sign(sum(days_early)) + 2] AS delivery_status
FROM deliveries
WHERE days_taken IS NOT NULL AND days_early IS NOT NULL
GROUP BY purchase_month, customer_state
HAVING total_orders > 10
