WITH seller_sales AS (
    SELECT seller_id, sum(price) AS sales_value, (sales_value * 100)::HUGEINT AS cents
    FROM order_items
    WHERE price IS NOT NULL AND order_id IN (
        SELECT order_id FROM shop_orders WHERE order_status IN ('delivered', 'shipped')
    )
    GROUP BY seller_id
)
SELECT seller_state, seller_id, sales_value,
       rank() OVER (PARTITION BY seller_state ORDER BY sales_value DESC) AS state_rank,
       ((cents * 100000 // nullif(sum(cents) OVER (PARTITION BY seller_state), 0))::BIGINT * 0.001)
           ::DECIMAL(38, 2) AS state_share_percent
FROM (SELECT DISTINCT seller_id, seller_state FROM sellers) JOIN seller_sales USING (seller_id)
QUALIFY state_rank <= 3
