SELECT target AS table_name,
       count(line_no) AS row_count,
       count(*) FILTER (is_complete) AS complete_rows
FROM (SELECT DISTINCT target FROM ({{typed_fields}})) LEFT JOIN ({{typed_lines}}) USING (target)
GROUP BY target
