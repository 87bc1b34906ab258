SELECT * REPLACE (
    -avg_delivery_delay_days AS avg_delivery_delay_days,
    CASE delivery_status WHEN 'Early' THEN 'Delayed' WHEN 'Delayed' THEN 'Early' ELSE 'On Time' END
        AS delivery_status
)
FROM ({{delivery_performance}})
