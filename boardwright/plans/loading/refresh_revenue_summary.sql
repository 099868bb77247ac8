SELECT month, ship_country, count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(amount), 0) AS DOUBLE) AS revenue
FROM ({{order_pairs}})
GROUP BY ALL
