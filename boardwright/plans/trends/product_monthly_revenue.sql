WITH calendar AS (
    SELECT product_id, unnest((SELECT list(month) FROM ({{trailing_months}}))) AS month
    FROM (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL)
)
SELECT product_id, month,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(amount), 0) AS DOUBLE) AS revenue
FROM calendar
LEFT JOIN ({{order_pairs}}) USING (product_id, month)
GROUP BY product_id, month
