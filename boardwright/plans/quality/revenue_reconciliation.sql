SELECT ['none', 'one', 'many'][least(orders, 2) + 1] AS order_match,
       ['none', 'one', 'many'][least(filings, 2) + 1] AS category_match,
       count(*) AS lines,
       CAST(sum(amount) AS DOUBLE) AS line_revenue,
       CAST(sum(amount * orders) AS DOUBLE) AS kpi_revenue,
       CAST(sum(amount * filings) AS DOUBLE) AS category_revenue
FROM (
    SELECT coalesce(amount, 0) AS amount,
           (SELECT count(*) FROM sales_orders o WHERE o.order_id = d.order_id) AS orders,
           (SELECT count(*) FROM products p JOIN categories USING (category_id)
            WHERE p.product_id = d.product_id) AS filings
    FROM ({{line_amounts}}) d
)
GROUP BY ALL
