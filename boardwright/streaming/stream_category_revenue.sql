SELECT category_name, count(*) AS lines,
       CAST(round(sum(amount) * 0.000001, 1) AS DOUBLE) AS revenue_m
FROM ({{filed_lines}})
GROUP BY category_name
