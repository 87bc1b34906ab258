WITH mentions AS (
    SELECT order_id,
           lower(coalesce(review_comment_message, '')) AS message,
           len(regexp_extract_all(message, 'tardun[^ \t\n\r\f]*')) AS matches
    FROM (SELECT DISTINCT * FROM order_reviews)
)
SELECT category_name,
       count(*) AS review_count,
       count(*) FILTER (matches > 0) AS mentioning_reviews,
       sum(matches)::BIGINT AS term_total,
       ((mentioning_reviews * 100000 // review_count) * 0.001)::DECIMAL(38, 2) AS mention_percentage
FROM ({{order_categories}}) JOIN mentions USING (order_id)
GROUP BY category_name
