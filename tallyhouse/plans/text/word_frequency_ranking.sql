SELECT word, cnt,
       rank() OVER down AS frequency_rank,
       (sum(cnt) OVER down)::BIGINT AS cumulative_cnt,
       ((sum(cnt) OVER down * 10000000 // sum(cnt) OVER ())::BIGINT * 0.00001)::DECIMAL(38, 4)
           AS coverage_percent
FROM ({{word_count}})
WINDOW down AS (ORDER BY cnt DESC)
