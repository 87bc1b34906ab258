SELECT customer_state AS state,
       count(*) AS item_rows,
       count(DISTINCT order_id) AS total_orders,
       sum(price + freight_value) AS total_revenue,
       rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS revenue_rank
FROM order_items JOIN shop_orders USING (order_id) JOIN customers USING (customer_id)
WHERE order_status = 'delivered'
GROUP BY customer_state
