SELECT dt_col::DATE::TIMESTAMP AS day_start, str_col,
       count(*) AS row_count,
       sum(int_col)::BIGINT AS total_int
FROM event_feed
GROUP BY day_start, str_col
