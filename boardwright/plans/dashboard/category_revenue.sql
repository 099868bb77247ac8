SELECT category_name, CAST(round(sum(amount) * 0.000001, 1) AS DOUBLE) AS revenue_m
FROM ({{filed_lines}})
GROUP BY category_name
ORDER BY revenue_m DESC NULLS LAST, category_name NULLS LAST
