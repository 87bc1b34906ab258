SELECT unnest(['direct', 'buffered']) AS ingest_mode, batch_id,
       count(*) AS row_count,
       count(DISTINCT uuid_col) AS unique_uuids,
       sum(int_col)::BIGINT AS total_int
FROM event_feed
GROUP BY batch_id
