WITH amounts AS ({{line_amounts}}),
repeated AS (
    SELECT table_name, id, count(id) AS copies
    FROM (
        SELECT 'sales_orders' AS table_name, order_id AS id FROM sales_orders
        UNION ALL SELECT 'products', product_id FROM products
        UNION ALL SELECT 'categories', category_id FROM categories
    )
    GROUP BY ALL
    HAVING copies > 1
),
keyed AS (
    SELECT 'sales_orders' AS table_name, order_id AS id, amount FROM amounts
    UNION ALL SELECT 'products', product_id, amount FROM amounts
    UNION ALL SELECT 'categories', category_id, amount
    FROM amounts JOIN (SELECT DISTINCT product_id, category_id FROM products) USING (product_id)
)
SELECT r.table_name, r.id, copies, count(k.id) AS lines,
       CAST(coalesce(sum(amount), 0) * (copies - 1) AS DOUBLE) AS extra_revenue
FROM repeated r
LEFT JOIN keyed k ON k.table_name = r.table_name AND k.id = r.id
GROUP BY r.table_name, r.id, copies
