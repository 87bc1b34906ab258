WITH last_scores AS (
    SELECT order_id, review_score AS score
    FROM order_reviews
    WHERE review_score BETWEEN 1 AND 5
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST, review_score
    ) = 1
)
SELECT category_name,
       count(*) AS order_count,
       count(score) AS reviewed_orders,
       ((sum(score) * 1000 // nullif(reviewed_orders, 0))::BIGINT * 0.001)::DECIMAL(38, 2)
           AS avg_review_score,
       ((count(*) FILTER (score = 1) * 100000 // nullif(reviewed_orders, 0)) * 0.001)
           ::DECIMAL(38, 2) AS low_score_percentage,
       rank() OVER (ORDER BY sum(score) / nullif(reviewed_orders, 0) DESC NULLS LAST)
           AS satisfaction_rank
FROM ({{order_categories}}) LEFT JOIN last_scores USING (order_id)
WHERE order_id IN (SELECT order_id FROM shop_orders WHERE order_status = 'delivered')
GROUP BY category_name
HAVING order_count > 10
