WITH pairs AS (SELECT *, CAST(known_at AS DATE) AS known_on FROM ({{order_pairs}})),
days AS (
    SELECT CAST(unnest(generate_series(min(known_on), max(known_on), INTERVAL 1 DAY)) AS DATE) AS day
    FROM pairs
),
amounts AS (SELECT known_on AS day, sum(amount) AS amount FROM pairs GROUP BY ALL),
new_orders AS (
    SELECT day, count(*) AS added_orders
    FROM (SELECT min(known_on) AS day FROM pairs GROUP BY order_id)
    GROUP BY day
),
new_countries AS (
    SELECT day, count(ship_country) AS added_countries
    FROM (SELECT ship_country, min(known_on) AS day FROM pairs GROUP BY ship_country)
    GROUP BY day
),
running AS (
    SELECT day,
           sum(amount) OVER (ORDER BY day) AS revenue,
           CAST(sum(added_orders) OVER (ORDER BY day) AS BIGINT) AS orders,
           CAST(sum(added_countries) OVER (ORDER BY day) AS BIGINT) AS countries
    FROM days
    LEFT JOIN amounts USING (day)
    LEFT JOIN new_orders USING (day)
    LEFT JOIN new_countries USING (day)
)
SELECT day, CAST(round(revenue, 0) AS DOUBLE) AS total_revenue, orders AS total_orders,
       {{mean_order_value}} AS avg_order_value, countries
FROM running
