WITH counted AS (
    SELECT region, is_marital,
           count(*) AS persons,
           count(*) FILTER (is_young_man) AS cnt_male,
           count(*) FILTER (is_young_woman) AS cnt_female,
           cnt_male + cnt_female AS cohort
    FROM ({{cohort_members}})
    GROUP BY region, is_marital
)
SELECT * EXCLUDE (cohort),
       rank() OVER (PARTITION BY is_marital ORDER BY cohort DESC) AS cohort_rank,
       ((cohort * 100000 // nullif(sum(cohort) OVER (PARTITION BY is_marital), 0))::BIGINT * 0.001)
           ::DECIMAL(38, 2) AS cohort_share_percent
FROM counted
