WITH sales AS (
    SELECT product_category_name AS category_name,
           date_trunc('month', order_purchase_timestamp) AS month,
           sum(price) AS revenue
    FROM shop_orders JOIN order_items USING (order_id) JOIN products USING (product_id)
    WHERE order_status = 'delivered'
    GROUP BY category_name, month
    HAVING category_name IS NOT NULL AND month IS NOT NULL AND revenue IS NOT NULL
),
calendar AS (
    SELECT category_name,
           unnest(generate_series(
               (SELECT min(month) FROM sales), (SELECT max(month) FROM sales), INTERVAL 1 MONTH
           )) AS month
    FROM (SELECT DISTINCT category_name FROM sales)
),
series AS (
    SELECT category_name, month, coalesce(revenue, 0) AS y,
           row_number() OVER (PARTITION BY category_name ORDER BY month) - 1 AS x
    FROM calendar LEFT JOIN sales USING (category_name, month)
)
SELECT category_name,
       count(*)::INTEGER AS months,
       sum(y) AS total_revenue,
       if(count(*) = 1, 0, regr_slope(y, x)) AS monthly_slope,
       strftime(max(month) + INTERVAL 1 MONTH, '%Y-%m') AS forecast_month,
       avg(y) + monthly_slope * (count(*) - avg(x)) AS forecast_revenue
FROM series
GROUP BY category_name
