SELECT row_id, o.order_id, order_date, ship_country, CAST(amount AS DOUBLE) AS line_revenue
FROM ({{converted_deliveries}}) d
JOIN sales_orders o ON o.order_id = d.keys[1]
