SELECT file_id, line_no, target, line_text,
       CASE WHEN line_text = '' THEN 'blank'
            WHEN NOT is_whole THEN 'field_count'
            ELSE 'bad_value' END AS reason,
       if(is_whole, first_bad, NULL) AS bad_column
FROM ({{typed_lines}})
WHERE NOT is_whole OR first_bad IS NOT NULL
