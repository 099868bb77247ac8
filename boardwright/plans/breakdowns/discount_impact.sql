SELECT category_name, discount, lines, CAST(total AS DOUBLE) AS gross,
       CAST(total * discount AS DOUBLE) AS given_away, CAST(net AS DOUBLE) AS revenue,
       CAST(total AS DOUBLE) / nullif(sum(total) OVER (PARTITION BY category_name), 0) AS gross_share
FROM (
    SELECT category_name, discount, count(*) AS lines, sum(unit_price * quantity) AS total,
           sum(amount) AS net
    FROM ({{filed_lines}})
    WHERE amount IS NOT NULL
    GROUP BY ALL
)
