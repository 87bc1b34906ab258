SELECT table_name,
       (row_number() OVER (
           PARTITION BY table_name
           ORDER BY event_time DESC, query_id DESC, query_duration_ms DESC, read_rows DESC,
                    read_bytes DESC
       ))::INTEGER AS position,
       query_id, event_time, query_duration_ms, read_rows, read_bytes
FROM (VALUES ('person_data'), ('person_data_opt'), ('person_data_codec')) AS tables (table_name)
JOIN query_log ON query_text LIKE '%FROM default.' || table_name || '%'
WHERE entry_type = 'QueryFinish'
QUALIFY position <= 5
