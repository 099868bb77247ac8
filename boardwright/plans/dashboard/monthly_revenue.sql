SELECT strftime(m.month, '%Y-%m') AS month,
       strftime(m.month, '%b %Y') AS label,
       CAST(coalesce(round(sum(p.amount) * 0.000001, 2), 0) AS DOUBLE) AS revenue_m
FROM ({{trailing_months}}) m
LEFT JOIN ({{order_pairs}}) p ON p.month = m.month
GROUP BY m.month
ORDER BY m.month
