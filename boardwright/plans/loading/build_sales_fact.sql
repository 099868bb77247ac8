SELECT d.order_id, d.product_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
       o.ship_country, c.category_name, o.order_id IS NOT NULL AS has_order,
       c.category_id IS NOT NULL AS has_category, CAST(d.amount AS DOUBLE) AS line_revenue
FROM ({{line_amounts}}) d
LEFT JOIN sales_orders o ON o.order_id = d.order_id
LEFT JOIN products p ON p.product_id = d.product_id
LEFT JOIN categories c ON c.category_id = p.category_id
