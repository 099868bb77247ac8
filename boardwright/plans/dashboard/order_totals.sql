SELECT order_id, order_date, ship_country,
       coalesce(lines, 0) AS lines,
       CAST(coalesce(money, 0) AS DOUBLE) AS revenue,
       {{currency_text}} AS display
FROM sales_orders
LEFT JOIN (
    SELECT order_id, count(*) AS lines, round(sum(amount), 2) AS money
    FROM ({{line_amounts}})
    GROUP BY order_id
) USING (order_id)
