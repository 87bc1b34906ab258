WITH numbered AS (
    SELECT *, row_number() OVER (
               PARTITION BY query_name, layout
               ORDER BY event_time DESC, query_id DESC, query_duration_ms DESC
           ) <= 5 AS is_recent
    FROM query_log
    WHERE entry_type = 'QueryFinish' AND query_name != '' AND layout != ''
)
SELECT query_name, layout,
       count(*) AS total_runs,
       (count(*) FILTER (is_recent))::INTEGER AS recent_runs,
       max(event_time) AS last_finished,
       sum(query_duration_ms) FILTER (is_recent) AS total_ms,
       ((total_ms * 1000 // recent_runs)::BIGINT * 0.001)::DECIMAL(38, 2) AS mean_ms
FROM numbered
GROUP BY query_name, layout
