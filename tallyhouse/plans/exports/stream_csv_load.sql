SELECT file_id, target, count(line_no) AS row_count, count(*) FILTER (is_complete) AS complete_rows
FROM (SELECT DISTINCT file_id, target FROM csv_lines)
LEFT JOIN ({{typed_lines}}) USING (file_id, target)
WHERE target IN (SELECT target FROM ({{typed_fields}}))
GROUP BY file_id, target
