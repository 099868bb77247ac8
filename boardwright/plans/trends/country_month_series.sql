WITH calendar AS (
    SELECT ship_country,
           CAST(unnest(generate_series(date_trunc('month', min(order_date)),
                                       max(order_date), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM sales_orders
    GROUP BY ship_country
),
series AS (
    SELECT c.ship_country, c.month AS first_day, coalesce(sum(amount), 0) AS total
    FROM calendar c
    LEFT JOIN ({{order_pairs}}) p
        ON p.month = c.month AND p.ship_country IS NOT DISTINCT FROM c.ship_country
    GROUP BY ALL
)
SELECT ship_country, strftime(first_day, '%Y-%m') AS month, strftime(first_day, '%b %Y') AS label,
       CAST(total AS DOUBLE) AS revenue,
       CAST(sum(total) OVER (PARTITION BY ship_country ORDER BY first_day) AS DOUBLE)
           AS running_revenue
FROM series
