SELECT if(grouping(month) = 0, 'm', '-') || if(grouping(ship_country) = 0, 's', '-')
           || if(grouping(category_name) = 0, 'c', '-') AS level,
       month, ship_country, category_name, count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(amount), 0) AS DOUBLE) AS revenue
FROM (
    SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month
    FROM ({{filed_lines}})
    JOIN sales_orders USING (order_id)
)
GROUP BY CUBE (month, ship_country, category_name)
HAVING count(*) > 0
