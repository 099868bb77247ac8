WITH calendar AS (
    SELECT ship_country,
           CAST(unnest(generate_series(DATE '2023-04-01' - 49, DATE '2024-03-31', INTERVAL 1 DAY))
                AS DATE) AS day
    FROM (SELECT DISTINCT ship_country FROM sales_orders)
),
daily AS (
    SELECT c.ship_country, c.day, coalesce(sum(amount), 0) AS total
    FROM calendar c
    LEFT JOIN ({{order_pairs}}) p
        ON CAST(p.order_date AS DATE) = c.day AND p.ship_country IS NOT DISTINCT FROM c.ship_country
    GROUP BY ALL
),
judged AS (
    SELECT *, quantile_disc(total, 0.5) OVER (
        PARTITION BY ship_country, dayofweek(day) ORDER BY day
        ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    ) AS usual
    FROM daily
)
SELECT ship_country, day, CAST(total AS DOUBLE) AS revenue, CAST(usual AS DOUBLE) AS baseline,
       CASE WHEN total > usual THEN 'high' ELSE 'low' END AS direction
FROM judged
WHERE day >= DATE '2023-04-01' AND usual > 0 AND (total > 2 * usual OR 2 * total < usual)
