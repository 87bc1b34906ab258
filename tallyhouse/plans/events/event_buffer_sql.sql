WITH RECURSIVE batches AS (
    SELECT batch_id, 10 * (row_number() OVER (ORDER BY batch_id) - 1) // count(*) OVER () + 1 AS due
    FROM (SELECT DISTINCT batch_id FROM event_feed)
),
delivered AS (
    SELECT step::INTEGER AS step, count(due) AS visible_rows,
           count(DISTINCT uuid_col) AS unique_uuids, coalesce(sum(int_col), 0)::BIGINT AS total_int
    FROM range(12) AS steps (step)
    LEFT JOIN (FROM event_feed JOIN batches USING (batch_id)) ON due <= step
    GROUP BY step
),
flushed (step, flushed_rows) AS (
    SELECT 0, 0::BIGINT
    UNION ALL
    SELECT delivered.step,
           if(delivered.step = 11
              OR 4 * (visible_rows - flushed_rows) >= (SELECT count(*) FROM event_feed),
              visible_rows, flushed_rows)
    FROM flushed JOIN delivered ON delivered.step = flushed.step + 1
)
SELECT step, flushed_rows, visible_rows, unique_uuids, total_int
FROM flushed JOIN delivered USING (step)
