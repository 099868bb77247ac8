WITH totals AS (
    SELECT ship_country, sum(amount) AS revenue, count(DISTINCT order_id) AS orders
    FROM ({{order_pairs}})
    GROUP BY ship_country
),
rounded AS (
    SELECT ship_country, orders, round(revenue, 0) AS total,
           CAST({{mean_order_value}} AS DECIMAL(30, 2)) AS average
    FROM totals
)
SELECT ship_country,
       CAST(total AS DOUBLE) AS total_revenue,
       orders AS total_orders,
       CAST(average AS DOUBLE) AS avg_order_value,
       (SELECT {{currency_text}} FROM (SELECT total AS money)) AS revenue_text,
       format('{:,}', orders) AS orders_text,
       (SELECT {{currency_text}} FROM (SELECT average AS money)) AS average_text
FROM rounded
