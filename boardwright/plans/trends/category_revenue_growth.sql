WITH sold AS (
    SELECT category_name, CAST(date_trunc('month', order_date) AS DATE) AS sold_in,
           sum(amount) AS amount
    FROM ({{filed_lines}})
    JOIN sales_orders USING (order_id)
    GROUP BY ALL
),
aged AS (
    SELECT *, date_diff('month', sold_in, month) AS age
    FROM (SELECT *, unnest((SELECT list(month) FROM ({{trailing_months}}))) AS month FROM sold)
),
totals AS (
    SELECT category_name, month,
           coalesce(sum(amount) FILTER (age = 0), 0) AS present,
           coalesce(sum(amount) FILTER (age = 12), 0) AS earlier,
           coalesce(sum(amount) FILTER (age BETWEEN 0 AND 11), 0) AS rolling
    FROM aged
    GROUP BY ALL
)
SELECT category_name, month, CAST(present AS DOUBLE) AS revenue,
       CAST(earlier AS DOUBLE) AS prior_year,
       CASE WHEN earlier > 0 THEN CAST(present - earlier AS DOUBLE) / earlier END AS growth,
       CAST(rolling AS DOUBLE) AS rolling_revenue
FROM totals
