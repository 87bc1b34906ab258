WITH runs AS (
    SELECT min(event_time)::DATE AS log_date,
           CASE WHEN list_contains(list(entry_type), 'QueryFinish') THEN 'finished'
                WHEN list_has_any(
                    list(entry_type), ['ExceptionWhileProcessing', 'ExceptionBeforeStart']
                ) THEN 'failed'
                ELSE 'unfinished' END AS outcome,
           max(query_duration_ms) AS duration_ms,
           max(read_bytes) AS bytes
    FROM query_log
    GROUP BY query_id
)
SELECT log_date,
       count(*) FILTER (outcome = 'finished') AS finished_runs,
       count(*) FILTER (outcome = 'failed') AS failed_runs,
       count(*) FILTER (outcome = 'unfinished') AS unfinished_runs,
       sum(duration_ms)::BIGINT AS total_duration_ms,
       sum(bytes)::BIGINT AS total_read_bytes,
       (sum(sum(bytes)) OVER (ORDER BY log_date))::BIGINT AS cumulative_read_bytes
FROM runs
GROUP BY log_date
