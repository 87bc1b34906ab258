WITH first_purchases AS (
    SELECT order_id, date_trunc('month', min(order_purchase_timestamp)) AS month
    FROM shop_orders
    WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
    GROUP BY order_id
),
months AS (
    SELECT month,
           count(DISTINCT order_id) AS orders,
           sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS revenue,
           (revenue * 100)::HUGEINT AS cents
    FROM first_purchases JOIN (SELECT DISTINCT * FROM order_items) USING (order_id)
    GROUP BY month
)
SELECT strftime(this.month, '%Y-%m') AS year_month,
       this.orders AS order_count,
       this.revenue AS total_revenue,
       ((this.cents * 10 // this.orders)::BIGINT * 0.001)::DECIMAL(38, 2) AS avg_order_value,
       (((this.cents - month_ago.cents) * 100000 // nullif(month_ago.cents, 0))::BIGINT * 0.001)
           ::DECIMAL(38, 2) AS month_growth_percent,
       (((this.cents - year_ago.cents) * 100000 // nullif(year_ago.cents, 0))::BIGINT * 0.001)
           ::DECIMAL(38, 2) AS year_growth_percent
FROM months AS this
LEFT JOIN months AS month_ago ON month_ago.month = this.month - INTERVAL 1 MONTH
LEFT JOIN months AS year_ago ON year_ago.month = this.month - INTERVAL 12 MONTH
