WITH changes AS (
    SELECT * EXCLUDE (file_id, line_no, is_whole)
    FROM ({{exported_orders}})
    WHERE is_whole AND order_id != ''
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_id DESC, line_no DESC) = 1
)
SELECT *, 'kept' AS row_source FROM shop_orders ANTI JOIN changes USING (order_id)
UNION ALL
SELECT *, 'updated' FROM changes SEMI JOIN shop_orders USING (order_id)
UNION ALL
SELECT *, 'inserted' FROM changes ANTI JOIN shop_orders USING (order_id)
