WITH placed AS (
    SELECT 'date_birth' AS sort_key, region, date_birth,
           (row_number() OVER (ORDER BY date_birth, region) - 1) // 1000 AS block
    FROM person_data
    UNION ALL
    SELECT 'region,date_birth', region, date_birth,
           (row_number() OVER (ORDER BY region, date_birth) - 1) // 1000
    FROM person_data
),
blocks AS (
    SELECT sort_key, count(*) AS persons, min(region) AS low, max(region) AS high,
           min(date_birth) <= DATE '2000-01-31' AND max(date_birth) >= DATE '2000-01-01'
               AND ('20' BETWEEN low AND high OR '25' BETWEEN low AND high
                    OR '43' BETWEEN low AND high OR '59' BETWEEN low AND high) AS for_births,
           '80' BETWEEN low AND high AS for_married
    FROM placed
    GROUP BY sort_key, block
),
choices AS (
    SELECT sort_key, unnest(['birth_cohort', 'married_cohort']) AS query_name
    FROM (VALUES ('date_birth'), ('region,date_birth')) AS sort_keys (sort_key)
),
judged AS (
    SELECT *, if(query_name = 'birth_cohort', for_births, for_married) AS is_read
    FROM choices LEFT JOIN blocks USING (sort_key)
)
SELECT sort_key, query_name,
       count(persons) AS total_blocks,
       count(*) FILTER (is_read) AS blocks_read,
       coalesce(sum(persons) FILTER (is_read), 0)::BIGINT AS rows_read
FROM judged
GROUP BY sort_key, query_name
