WITH relations (child_table, parent_table, key_name) AS (
    VALUES ('order_items', 'shop_orders', 'order'),
           ('order_payments', 'shop_orders', 'order'),
           ('order_reviews', 'shop_orders', 'order'),
           ('order_items', 'products', 'product'),
           ('order_items', 'sellers', 'seller'),
           ('shop_orders', 'customers', 'customer'),
           ('products', 'product_category_translation', 'category')
),
key_values (table_name, key_name, value) AS (
    SELECT 'order_items', 'order', order_id FROM order_items
    UNION ALL SELECT 'order_payments', 'order', order_id FROM order_payments
    UNION ALL SELECT 'order_reviews', 'order', order_id FROM order_reviews
    UNION ALL SELECT 'shop_orders', 'order', order_id FROM shop_orders
    UNION ALL SELECT 'order_items', 'product', product_id FROM order_items
    UNION ALL SELECT 'products', 'product', product_id FROM products
    UNION ALL SELECT 'order_items', 'seller', seller_id FROM order_items
    UNION ALL SELECT 'sellers', 'seller', seller_id FROM sellers
    UNION ALL SELECT 'shop_orders', 'customer', customer_id FROM shop_orders
    UNION ALL SELECT 'customers', 'customer', customer_id FROM customers
    UNION ALL SELECT 'products', 'category', product_category_name FROM products
    UNION ALL SELECT 'product_category_translation', 'category', product_category_name
              FROM product_category_translation
),
child_matches AS (
    SELECT child_table, parent_table, child.value,
           (SELECT count(*) FROM key_values AS parent
            WHERE parent.table_name = parent_table
              AND parent.key_name = child.key_name
              AND parent.value = child.value) AS matches
    FROM relations JOIN key_values AS child
      ON child.table_name = child_table AND child.key_name = relations.key_name
)
SELECT child_table, parent_table,
       count(matches) AS child_rows,
       count(matches) FILTER (value IS NULL) AS null_key_rows,
       count(value) FILTER (matches = 0) AS orphan_rows,
       count(value) FILTER (matches = 1) AS single_match_rows,
       count(value) FILTER (matches > 1) AS multi_match_rows,
       coalesce(sum(matches), 0)::BIGINT AS joined_rows
FROM relations LEFT JOIN child_matches USING (child_table, parent_table)
GROUP BY child_table, parent_table
