SELECT * EXCLUDE (row_count) FROM ({{stream_bucket_summary}})
