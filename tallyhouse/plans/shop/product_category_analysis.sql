WITH categories AS (
    SELECT coalesce(product_category_name_english, product_category_name) AS category_name,
           count(*) AS total_orders,
           sum(price) AS revenue,
           (revenue * 100)::HUGEINT AS cents,
           nullif(count(price), 0) AS priced,
           sum(review_score) AS score_sum,
           nullif(count(review_score), 0) AS scores,
           count(*) FILTER (review_score = 1) AS lowest,
           nullif(count(review_id), 0) AS identified
    FROM order_items
    JOIN shop_orders USING (order_id)
    JOIN products USING (product_id)
    LEFT JOIN product_category_translation USING (product_category_name)
    LEFT JOIN order_reviews USING (order_id)
    WHERE order_status = 'delivered' AND product_category_name IS NOT NULL
    GROUP BY category_name
)
SELECT category_name, total_orders,
       revenue AS category_revenue,
       ((cents * 10 // priced)::BIGINT * 0.001)::DECIMAL(38, 2) AS avg_item_price,
       ((score_sum * 1000 // scores)::BIGINT * 0.001)::DECIMAL(38, 2) AS avg_review_score,
       (coalesce(lowest * 100000 // identified, 0) * 0.001)::DECIMAL(38, 2) AS low_score_percentage,
       rank() OVER (ORDER BY revenue DESC NULLS LAST) AS revenue_rank,
       rank() OVER (ORDER BY score_sum / scores DESC NULLS LAST) AS satisfaction_rank
FROM categories
WHERE total_orders > 10
