-- One line for every row of the five marts.
SELECT 'sales_monthly_analysis' AS mart, year_month AS label, total_orders AS order_count,
       total_revenue AS measure, year_month AS period
FROM ({{sales_monthly_analysis}})
UNION ALL
SELECT 'state_sales_ranking', state, total_orders, total_revenue, NULL
FROM ({{state_sales_ranking}})
UNION ALL
SELECT 'seller_performance_analysis', seller_id, orders_handled, total_sales_value, NULL
FROM ({{seller_performance_analysis}})
UNION ALL
SELECT 'delivery_performance', purchase_month || coalesce(' ' || customer_state, ''), total_orders,
       delay_percentage, purchase_month
FROM ({{delivery_performance}})
UNION ALL
SELECT 'product_category_analysis', category_name, total_orders, category_revenue, NULL
FROM ({{product_category_analysis}})
