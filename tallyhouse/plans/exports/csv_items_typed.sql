SELECT file_id, line_no,
       v[1] AS order_id, v[2]::INTEGER AS order_item_id, v[3] AS product_id, v[4] AS seller_id,
       v[5]::TIMESTAMP AS shipping_limit_date,
       v[6]::DECIMAL(10, 2) AS price, v[7]::DECIMAL(10, 2) AS freight_value
FROM ({{typed_lines}})
WHERE target = 'order_items'
