SELECT order_id, product_id, loaded_at, CAST(amount AS DOUBLE) AS line_revenue
FROM ({{line_amounts}}) d
WHERE NOT EXISTS (
    SELECT 1 FROM sales_orders o
    WHERE o.order_id = d.order_id
      AND o.loaded_at BETWEEN d.loaded_at - INTERVAL 24 HOUR AND d.loaded_at + INTERVAL 24 HOUR
)
