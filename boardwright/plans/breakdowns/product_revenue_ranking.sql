SELECT product_id, CAST(total AS DOUBLE) AS revenue, row_number() OVER best_first AS position,
       CAST(sum(total) OVER best_first AS DOUBLE) / nullif(sum(total) OVER (), 0) AS running_share
FROM (
    SELECT product_id, coalesce(sum(amount), 0) AS total
    FROM ({{line_amounts}})
    WHERE product_id IS NOT NULL
    GROUP BY product_id
)
WINDOW best_first AS (ORDER BY total DESC, product_id)
