SELECT year_month, total_orders, total_revenue, total_freight FROM ({{sales_monthly_analysis}})
