SELECT region,
       count(*) FILTER (is_young_man) AS cnt_male,
       count(*) FILTER (is_young_woman) AS cnt_female
FROM ({{cohort_members}})
WHERE strftime(date_birth, '%Y-%m') = '2000-01' AND region IN ('20', '25', '43', '59')
GROUP BY region
