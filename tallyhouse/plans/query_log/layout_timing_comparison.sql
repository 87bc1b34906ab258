WITH timings AS ({{last_five_runs}})
SELECT own.query_name, own.layout,
       own.recent_runs AS runs,
       own.mean_ms,
       base.mean_ms AS baseline_ms,
       (((own.total_ms * base.recent_runs - base.total_ms * own.recent_runs) * 100000
           // nullif(base.total_ms * own.recent_runs, 0))::BIGINT * 0.001)::DECIMAL(38, 2)
           AS change_percent
FROM timings AS own
LEFT JOIN timings AS base ON base.query_name = own.query_name AND base.layout = 'person_data'
