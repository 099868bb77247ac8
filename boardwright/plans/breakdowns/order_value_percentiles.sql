SELECT ship_country, orders, sorted[1] AS smallest,
       sorted[(orders * 50 + 99) // 100] AS p50,
       sorted[(orders * 90 + 99) // 100] AS p90,
       sorted[(orders * 99 + 99) // 100] AS p99,
       sorted[orders] AS largest
FROM (
    SELECT ship_country, count(*) AS orders, list(CAST(total AS DOUBLE) ORDER BY total) AS sorted
    FROM (SELECT ship_country, order_id, sum(amount) AS total FROM ({{order_pairs}}) GROUP BY ALL)
    WHERE total IS NOT NULL
    GROUP BY ship_country
)
