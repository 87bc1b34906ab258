WITH distinct_shipments AS (
    SELECT DISTINCT order_id, seller_state, customer_state,
           order_delivered_customer_date AS arrived, order_estimated_delivery_date AS promised
    FROM shop_orders
    JOIN customers USING (customer_id)
    JOIN order_items USING (order_id)
    JOIN sellers USING (seller_id)
    WHERE order_status = 'delivered' AND arrived IS NOT NULL AND promised IS NOT NULL
)
SELECT seller_state, customer_state,
       count(*) AS shipments,
       count(*) FILTER (arrived > promised) AS late_shipments,
       ((late_shipments * 100000 // shipments) * 0.001)::DECIMAL(38, 2) AS late_percentage,
       ((sum(arrived::DATE - promised::DATE) * 1000 // shipments)::BIGINT * 0.001)::DECIMAL(38, 2)
           AS avg_days_late,
       rank() OVER (ORDER BY late_shipments / shipments DESC) AS lateness_rank
FROM distinct_shipments
GROUP BY seller_state, customer_state
HAVING shipments > 10
