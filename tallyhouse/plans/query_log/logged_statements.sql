-- The entries of the query log that the event logs give, without their ids.
WITH events AS MATERIALIZED (
    SELECT DISTINCT log_id, if(json_valid(line_text), line_text, '{}') AS e,
           regexp_extract(e ->> 'Event', 'SparkListener(\w+)', 1) AS kind
    FROM run_log_lines
),
starts AS (
    SELECT log_id, (e ->> 'executionId')::BIGINT AS execution, (e ->> 'time')::BIGINT AS started,
           coalesce((e ->> 'rootExecutionId')::BIGINT, execution) AS root,
           e ->> 'description' AS description, e ->> 'physicalPlanDescription' AS plan,
           coalesce(array_to_string(e ->> '$.jobTags[*]', ','), '') AS tags
    FROM events WHERE kind = 'SQLExecutionStart'
),
ends AS (
    SELECT log_id, (e ->> 'executionId')::BIGINT AS execution, (e ->> 'time')::BIGINT AS ended,
           e ->> 'errorMessage' AS error
    FROM events WHERE kind = 'SQLExecutionEnd'
),
stages AS (
    SELECT log_id, stage, arg_min_null(execution, job) AS execution
    FROM (
        SELECT log_id, unnest(e ->> '$."Stage IDs"[*]') AS stage, (e ->> 'Job ID')::INTEGER AS job,
               (e ->> '$.Properties."spark.sql.execution.id"')::BIGINT AS execution
        FROM events WHERE kind = 'JobStart'
    )
    GROUP BY ALL
),
work AS (
    SELECT log_id, root,
           max((e ->> '$."Task Metrics"."Peak Execution Memory"')::BIGINT) AS memory,
           sum((e ->> '$."Task Metrics"."Input Metrics"."Records Read"')::BIGINT) AS records,
           sum((e ->> '$."Task Metrics"."Input Metrics"."Bytes Read"')::BIGINT) AS bytes
    FROM (SELECT *, e ->> 'Stage ID' AS stage FROM events WHERE kind = 'TaskEnd')
    JOIN stages USING (log_id, stage)
    JOIN starts USING (log_id, execution)
    GROUP BY ALL
),
sources AS (
    SELECT log_id, root, string_agg(DISTINCT ' FROM ' || name, '' ORDER BY ' FROM ' || name) AS names
    FROM (
        SELECT *, unnest(regexp_extract_all(plan, 'Scan parquet spark_catalog\.(\w+\.\w+)', 1)) AS name
        FROM starts
    )
    GROUP BY ALL
),
statements AS (
    SELECT *, concat(description, if(description ~ '\S+ at \S+:\d+', names, '')) AS query_text,
           regexp_extract(tags, '(?:^|,)query_name=([^,]*)', 1) AS query_name,
           regexp_extract(tags, '(?:^|,)layout=([^,]*)', 1) AS layout
    FROM starts
    LEFT JOIN ends USING (log_id, execution)
    LEFT JOIN work USING (log_id, root)
    LEFT JOIN sources USING (log_id, root)
    WHERE execution = root
)
SELECT query_text, if(plan = '', 'ExceptionBeforeStart', 'QueryStart') AS entry_type,
       epoch_ms(started // 1000 * 1000) AS event_time, 0 AS query_duration_ms, 0 AS memory_usage,
       0 AS read_rows, 0 AS read_bytes, query_name, layout
FROM statements
UNION ALL
SELECT query_text, if(error <> '', 'ExceptionWhileProcessing', 'QueryFinish'),
       epoch_ms(ended // 1000 * 1000), ended - started, coalesce(memory, 0),
       coalesce(records, 0)::BIGINT, coalesce(bytes, 0)::BIGINT, query_name, layout
FROM statements
WHERE plan <> '' AND ended IS NOT NULL
