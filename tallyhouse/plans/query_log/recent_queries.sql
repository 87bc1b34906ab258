SELECT (row_number() OVER (
           ORDER BY event_time DESC, query_id DESC, query_duration_ms DESC, memory_usage DESC,
                    query_text DESC
       ))::INTEGER AS position,
       query_id, event_time, query_text, query_duration_ms, memory_usage
FROM query_log
WHERE entry_type = 'QueryFinish'
QUALIFY position <= 5
