SELECT str_col,
       count(*) FILTER (recency > 3) AS flushed_rows,
       count(*) FILTER (recency <= 3) AS pending_rows,
       count(*) AS visible_rows,
       sum(int_col)::BIGINT AS total_int
FROM (SELECT *, dense_rank() OVER (ORDER BY batch_id DESC) AS recency FROM event_feed)
GROUP BY str_col
