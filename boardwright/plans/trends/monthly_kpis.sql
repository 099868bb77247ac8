WITH paired AS (
    SELECT m.month, count(DISTINCT order_id) AS orders,
           count(DISTINCT ship_country) AS countries, coalesce(sum(amount), 0) AS revenue
    FROM ({{trailing_months}}) m
    LEFT JOIN ({{order_pairs}}) p ON p.month = m.month
    GROUP BY m.month
),
unpaired AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
           count(DISTINCT order_id) AS empty_orders
    FROM sales_orders
    ANTI JOIN order_details USING (order_id)
    GROUP BY ALL
)
SELECT month, orders, coalesce(empty_orders, 0) AS empty_orders, countries,
       CAST(revenue AS DOUBLE) AS revenue, {{mean_order_value}} AS avg_order_value
FROM paired
LEFT JOIN unpaired USING (month)
