-- Every order row with every line of the same order_id.
SELECT o.order_id, o.order_date, o.ship_country, d.product_id, d.quantity,
       CAST(date_trunc('month', o.order_date) AS DATE) AS month,
       greatest(o.loaded_at, d.loaded_at) AS known_at,
       CAST(d.unit_price AS DECIMAL(28, 2)) * d.quantity * (1 - d.discount) AS amount
FROM sales_orders o
JOIN order_details d USING (order_id)
