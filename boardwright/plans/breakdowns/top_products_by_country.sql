SELECT ship_country,
       CAST(row_number() OVER (PARTITION BY ship_country ORDER BY total DESC, product_id)
            AS INTEGER) AS position,
       product_id,
       (SELECT min(product_name) FROM products p WHERE p.product_id = t.product_id) AS product_name,
       CAST(total AS DOUBLE) AS revenue
FROM (
    SELECT ship_country, product_id, sum(amount) AS total
    FROM ({{order_pairs}})
    WHERE product_id IS NOT NULL AND amount IS NOT NULL
    GROUP BY ALL
) t
QUALIFY position <= 10
