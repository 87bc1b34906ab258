SELECT order_id, order_item_id, product_id, seller_id, price, freight_value, order_status,
       strftime(order_purchase_timestamp, '%Y-%m') AS purchase_month,
       customer_state, seller_state,
       coalesce(product_category_name_english, product_category_name) AS category_name,
       review_id, review_score
FROM order_items
JOIN shop_orders USING (order_id)
LEFT JOIN customers USING (customer_id)
LEFT JOIN sellers USING (seller_id)
LEFT JOIN products USING (product_id)
LEFT JOIN product_category_translation USING (product_category_name)
LEFT JOIN order_reviews USING (order_id)
