SELECT category_name, count(*) AS lines,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM (
    SELECT category_name, CAST(discount AS DOUBLE) AS x, ln(quantity) AS y
    FROM ({{filed_lines}})
    WHERE quantity > 0 AND discount >= 0 AND discount < 1
)
GROUP BY category_name
