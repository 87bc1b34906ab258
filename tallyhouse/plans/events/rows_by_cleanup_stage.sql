WITH batches AS (
    SELECT batch_id, ntile(2) OVER (ORDER BY batch_id) AS half
    FROM (SELECT DISTINCT batch_id FROM event_feed)
),
feed AS (
    SELECT count(*) AS live_rows, coalesce(sum(int_col), 0)::BIGINT AS total_int,
           count(*) FILTER (half = 1) AS early_rows
    FROM event_feed JOIN batches USING (batch_id)
)
SELECT unnest(['before', 'partial', 'full']) AS stage, live_rows, total_int,
       unnest([early_rows + live_rows, live_rows, 0]) AS superseded_rows
FROM feed
