WITH occurrences AS (
    SELECT review_score, unnest(regexp_extract_all(review_comment_message, '[^ \t\n\r\f]+')) AS word
    FROM order_reviews
    WHERE review_score BETWEEN 1 AND 5
)
SELECT review_score, word,
       count(*) AS cnt,
       rank() OVER (PARTITION BY review_score ORDER BY cnt DESC) AS word_rank,
       ((cnt * 100000 // sum(count(*)) OVER (PARTITION BY review_score))::BIGINT * 0.001)
           ::DECIMAL(38, 2) AS share_percent
FROM occurrences
GROUP BY review_score, word
QUALIFY word_rank <= 50
