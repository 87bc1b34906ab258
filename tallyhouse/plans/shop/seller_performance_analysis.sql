WITH addresses AS (
    SELECT seller_id, seller_city, seller_state,
           count(DISTINCT order_id) AS orders_handled,
           count(order_item_id) AS total_items_sold,
           sum(price) AS sales,
           (sales * 100)::HUGEINT AS cents,
           nullif(count(price), 0) AS priced,
           sum(freight_value) AS freight
    FROM sellers JOIN order_items USING (seller_id) JOIN shop_orders USING (order_id)
    WHERE order_status IN ('delivered', 'shipped')
    GROUP BY seller_id, seller_city, seller_state
)
SELECT seller_id, seller_city, seller_state, orders_handled, total_items_sold,
       sales AS total_sales_value,
       ((cents * 10 // priced)::BIGINT * 0.001)::DECIMAL(38, 2) AS avg_item_price,
       freight AS total_freight_earned,
       rank() OVER (ORDER BY sales DESC NULLS LAST) AS sales_rank,
       ((cents * 100000 // nullif(sum(cents) OVER (), 0))::BIGINT * 0.001)::DECIMAL(38, 2)
           AS market_share_percent
FROM addresses
WHERE orders_handled > 5
