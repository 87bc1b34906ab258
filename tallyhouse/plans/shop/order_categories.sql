SELECT DISTINCT order_id, product_category_name AS category_name
FROM order_items JOIN products USING (product_id)
WHERE product_category_name IS NOT NULL
