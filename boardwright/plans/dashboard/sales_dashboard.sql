WITH kpis AS ({{sales_kpis}}),
tiles AS (
    SELECT unnest([1, 2, 3, 4]) AS position,
           unnest(['Total Revenue', 'Total Orders', 'Avg Order Value', 'Countries']) AS label,
           CAST(unnest([total_revenue, total_orders, avg_order_value, countries])
                AS DECIMAL(30, 2)) AS money
    FROM kpis
)
SELECT 'kpi' AS panel, position, label, CAST(coalesce(money, 0) AS DOUBLE) AS value,
       CASE position
           WHEN 2 THEN format('{:,}', CAST(money AS BIGINT))
           WHEN 4 THEN format('{}', CAST(money AS BIGINT))
           ELSE {{currency_text}}
       END AS display
FROM tiles
UNION ALL
SELECT 'monthly', CAST(row_number() OVER (ORDER BY month) AS INTEGER), label, revenue_m,
       printf('$%.2fM', revenue_m)
FROM ({{monthly_revenue}})
UNION ALL
SELECT 'category',
       CAST(row_number() OVER (ORDER BY revenue_m DESC NULLS LAST, category_name NULLS LAST)
            AS INTEGER),
       coalesce(category_name, 'null'), coalesce(revenue_m, 0),
       printf('$%.1fM', coalesce(revenue_m, 0))
FROM ({{category_revenue}})
