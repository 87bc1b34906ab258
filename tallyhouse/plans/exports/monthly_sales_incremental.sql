WITH all_orders AS (
    SELECT order_id, order_status, order_purchase_timestamp, false AS new_order FROM shop_orders
    UNION ALL
    SELECT order_id, order_status, order_purchase_timestamp, true FROM ({{exported_orders}})
),
all_items AS (
    SELECT order_id, price, freight_value, false AS new_item FROM order_items
    UNION ALL
    SELECT order_id, price, freight_value, true FROM ({{csv_items_typed}})
)
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS year_month,
       count(*) AS total_orders,
       count(*) FILTER (new_order OR new_item) AS added_orders,
       sum(price + freight_value) AS total_revenue,
       sum(sum(price + freight_value)) OVER (ORDER BY year_month) AS cumulative_revenue
FROM all_orders JOIN all_items USING (order_id)
WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
GROUP BY year_month
HAVING total_orders > 10
