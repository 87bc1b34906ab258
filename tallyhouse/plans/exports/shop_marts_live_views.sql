WITH loaded AS MATERIALIZED ({{typed_lines}})
SELECT 'before' AS stage, mart, label, order_count, measure FROM ({{mart_rows}})
UNION ALL (
    -- The grown tables hide the given tables of the same names.
    WITH shop_orders AS (FROM main.shop_orders UNION ALL BY NAME FROM ({{exported_orders}})),
    order_items AS (FROM main.order_items UNION ALL BY NAME FROM ({{csv_items_typed}})),
    customers AS (
        SELECT customer_id, customer_unique_id, customer_state FROM main.customers
        UNION ALL SELECT v[1], v[2], v[5] FROM loaded WHERE target = 'customers'
    ),
    sellers AS (
        SELECT seller_id, seller_city, seller_state FROM main.sellers
        UNION ALL SELECT v[1], v[3], v[4] FROM loaded WHERE target = 'sellers'
    ),
    products AS (
        SELECT product_id, product_category_name FROM main.products
        UNION ALL SELECT v[1], v[2] FROM loaded WHERE target = 'products'
    ),
    product_category_translation AS (
        FROM main.product_category_translation
        UNION ALL SELECT v[1], v[2] FROM loaded WHERE target = 'product_category_translation'
    ),
    order_reviews AS (
        SELECT review_id, order_id, review_score FROM main.order_reviews
        UNION ALL SELECT v[1], v[2], v[3]::INTEGER FROM loaded WHERE target = 'order_reviews'
    )
    SELECT 'after', mart, label, order_count, measure FROM ({{mart_rows}})
)
