-- The loaded tables hide the typed tables of the same names.
WITH loaded AS MATERIALIZED ({{typed_lines}}),
shop_orders AS ({{exported_orders}}),
order_items AS ({{csv_items_typed}}),
customers AS (
    SELECT v[1] AS customer_id, v[2] AS customer_unique_id, v[5] AS customer_state
    FROM loaded WHERE target = 'customers'
),
sellers AS (
    SELECT v[1] AS seller_id, v[3] AS seller_city, v[4] AS seller_state
    FROM loaded WHERE target = 'sellers'
),
products AS (
    SELECT v[1] AS product_id, v[2] AS product_category_name FROM loaded WHERE target = 'products'
),
product_category_translation AS (
    SELECT v[1] AS product_category_name, v[2] AS product_category_name_english
    FROM loaded WHERE target = 'product_category_translation'
),
order_reviews AS (
    SELECT v[1] AS review_id, v[2] AS order_id, v[3]::INTEGER AS review_score
    FROM loaded WHERE target = 'order_reviews'
)
SELECT mart, label, order_count, measure FROM ({{mart_rows}})
