WITH charged AS (
    SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS items_total
    FROM order_items GROUP BY order_id
),
paid AS (
    SELECT order_id, sum(coalesce(payment_value, 0)) AS paid_total
    FROM order_payments GROUP BY order_id
)
SELECT order_id, items_total, paid_total,
       coalesce(paid_total, 0) - coalesce(items_total, 0) AS difference,
       CASE WHEN items_total IS NULL THEN 'no_items'
            WHEN paid_total IS NULL THEN 'no_payments'
            WHEN difference > 0 THEN 'overpaid'
            ELSE 'underpaid' END AS finding
FROM charged FULL JOIN paid USING (order_id)
WHERE order_id IS NOT NULL AND items_total IS DISTINCT FROM paid_total
