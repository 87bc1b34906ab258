SELECT target AS table_name, column_name,
       count(line_no) AS row_count,
       count(line_no) - count(value) AS null_count,
       count(*) FILTER (value = '') AS empty_count,
       count(DISTINCT value) AS distinct_count
FROM ({{typed_fields}})
GROUP BY target, column_name
