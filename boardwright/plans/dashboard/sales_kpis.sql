SELECT CAST(round(revenue, 0) AS DOUBLE) AS total_revenue,
       orders AS total_orders,
       {{mean_order_value}} AS avg_order_value,
       countries
FROM (
    SELECT sum(amount) AS revenue,
           count(DISTINCT order_id) AS orders,
           count(DISTINCT ship_country) AS countries
    FROM ({{order_pairs}})
)
