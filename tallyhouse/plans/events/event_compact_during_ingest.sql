SELECT int_col,
       count(*) AS row_count,
       count(DISTINCT uuid_col) AS unique_uuids,
       min(dt_col) AS first_dt,
       max(dt_col) AS last_dt
FROM event_feed
GROUP BY int_col
