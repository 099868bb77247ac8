SELECT day, ship_country, count(*) AS orders, count(*) FILTER (first_loaded > day + 3) AS late_orders
FROM (
    SELECT CAST(order_date AS DATE) AS day, ship_country, order_id,
           CAST(min(loaded_at) AS DATE) AS first_loaded
    FROM sales_orders
    WHERE order_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
