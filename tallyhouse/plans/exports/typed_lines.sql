-- Every data line with the list "v" of its typed values, as text.
SELECT target, file_id, line_no, line_text,
       list(value ORDER BY place) AS v,
       count(value) = width AS is_complete,
       len(string_split(line_text, ',')) = width AS is_whole,
       arg_min(column_name, place) FILTER (value IS NULL AND field NOT IN ('', '\N')) AS first_bad
FROM ({{typed_fields}})
WHERE line_no IS NOT NULL
GROUP BY target, file_id, line_no, line_text, width
