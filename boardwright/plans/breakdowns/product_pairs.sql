WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS support
    FROM (SELECT DISTINCT order_id, product_id FROM order_details)
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets,
       a.support AS baskets_a, b.support AS baskets_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.support * b.support) AS lift
FROM items a
JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.support, b.support
HAVING count(*) >= 3
