-- Every declared field of every data line. "value" is the typed value as text, or null.
WITH tables (target, columns) AS (
    VALUES ('geolocation', ['geolocation_zip_code_prefix', 'geolocation_lat double',
                'geolocation_lng double', 'geolocation_city', 'geolocation_state']),
           ('customers', ['customer_id', 'customer_unique_id', 'customer_zip_code_prefix',
                'customer_city', 'customer_state']),
           ('sellers', ['seller_id', 'seller_zip_code_prefix', 'seller_city', 'seller_state']),
           ('products', ['product_id', 'product_category_name', 'product_name_lenght int',
                'product_description_lenght int', 'product_photos_qty int', 'product_weight_g int',
                'product_length_cm int', 'product_height_cm int', 'product_width_cm int']),
           ('product_category_translation',
                ['product_category_name', 'product_category_name_english']),
           ('shop_orders', ['order_id', 'customer_id', 'order_status',
                'order_purchase_timestamp time', 'order_approved_at time',
                'order_delivered_carrier_date time', 'order_delivered_customer_date time',
                'order_estimated_delivery_date time']),
           ('order_items', ['order_id', 'order_item_id int', 'product_id', 'seller_id',
                'shipping_limit_date time', 'price money', 'freight_value money']),
           ('order_payments', ['order_id', 'payment_sequential int', 'payment_type',
                'payment_installments int', 'payment_value money']),
           ('order_reviews', ['review_id', 'order_id', 'review_score int', 'review_comment_title',
                'review_comment_message', 'review_creation_date time',
                'review_answer_timestamp time'])
),
declared AS (
    SELECT target, len(columns) AS width, generate_subscripts(columns, 1) AS place,
           unnest(columns) AS declaration
    FROM tables
)
SELECT target, file_id, line_no, line_text, width, place,
       split_part(declaration, ' ', 1) AS column_name,
       split_part(declaration, ' ', 2) AS kind,
       string_split(line_text, ',')[place] AS field,
       CASE
           WHEN kind = '' THEN nullif(field, '\N')
           WHEN kind = 'int' AND regexp_full_match(field, '-?[0-9]+')
               THEN try_cast(field AS INTEGER)::VARCHAR
           WHEN kind = 'money' AND regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?')
                   AND abs(try_cast(field AS DECIMAL(38, 2))) < 100000000
               THEN try_cast(field AS DECIMAL(38, 2))::VARCHAR
           WHEN kind = 'double' AND regexp_full_match(field, '-?[0-9]+(\.[0-9]+)?')
                   AND isfinite(try_cast(field AS DOUBLE))
               THEN (try_cast(field AS DOUBLE) + 0.0)::VARCHAR
           WHEN kind = 'time' AND NOT starts_with(field, '0000')
                   AND regexp_full_match(field, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
               THEN try_strptime(field, '%Y-%m-%d %H:%M:%S')::VARCHAR
       END AS value
FROM declared LEFT JOIN (SELECT * FROM csv_lines WHERE line_no != 1) USING (target)
