-- Each person with the cohort that their birth year puts them in, as of 2025.
SELECT *,
       gender = 1 AND year(date_birth) BETWEEN 1985 AND 2005 AS is_young_man,
       gender = 0 AND year(date_birth) BETWEEN 1995 AND 2007 AS is_young_woman
FROM person_data
