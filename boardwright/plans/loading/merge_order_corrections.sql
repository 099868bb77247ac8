SELECT order_id, order_date, ship_country, loaded_at,
       min(loaded_at) OVER (PARTITION BY order_id) AS first_loaded_at,
       count(DISTINCT (order_date, ship_country)) OVER (PARTITION BY order_id) > 1 AS corrected
FROM sales_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY loaded_at DESC, order_date DESC NULLS LAST, ship_country DESC NULLS LAST
) = 1
