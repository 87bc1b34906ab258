WITH lateness AS (
    SELECT order_id,
           max(order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INTEGER
               AS days_late
    FROM shop_orders
    WHERE order_status = 'delivered' AND order_id IS NOT NULL
    GROUP BY order_id
    HAVING days_late IS NOT NULL
)
SELECT days_late,
       count(DISTINCT order_id) AS order_count,
       count(review_score) AS review_count,
       ((sum(review_score) * 1000 // nullif(review_count, 0))::BIGINT * 0.001)::DECIMAL(38, 2)
           AS avg_review_score,
       ((count(*) FILTER (review_score = 1) * 100000 // nullif(review_count, 0)) * 0.001)
           ::DECIMAL(38, 2) AS low_score_percentage
FROM lateness
LEFT JOIN (SELECT DISTINCT * FROM order_reviews WHERE review_score BETWEEN 1 AND 5) USING (order_id)
GROUP BY days_late
