SELECT 'customers' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM customers WHERE COLUMNS(*) IS NOT NULL) AS complete_rows
FROM customers
UNION ALL
SELECT 'order_items' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM order_items WHERE COLUMNS(*) IS NOT NULL) AS complete_rows
FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM order_payments WHERE COLUMNS(*) IS NOT NULL) AS complete_rows
FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM order_reviews WHERE COLUMNS(*) IS NOT NULL) AS complete_rows
FROM order_reviews
UNION ALL
SELECT 'product_category_translation' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM product_category_translation WHERE COLUMNS(*) IS NOT NULL)
           AS complete_rows
FROM product_category_translation
UNION ALL
SELECT 'products' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM products WHERE COLUMNS(*) IS NOT NULL) AS complete_rows
FROM products
UNION ALL
SELECT 'sellers' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM sellers WHERE COLUMNS(*) IS NOT NULL) AS complete_rows
FROM sellers
UNION ALL
SELECT 'shop_orders' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM shop_orders WHERE COLUMNS(*) IS NOT NULL) AS complete_rows
FROM shop_orders
