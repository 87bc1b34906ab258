SELECT mart,
       (row_number() OVER (
           PARTITION BY mart ORDER BY period, measure DESC NULLS LAST, label NULLS LAST
       ))::INTEGER AS position,
       label, measure
FROM ({{mart_rows}})
QUALIFY position <= 10
