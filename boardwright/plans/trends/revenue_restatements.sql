SELECT month, months_late, lines, CAST(added AS DOUBLE) AS added_revenue,
       CAST(sum(added) OVER (PARTITION BY month ORDER BY months_late) AS DOUBLE) AS stated_revenue
FROM (
    SELECT month, CAST(greatest(date_diff('month', month, known_at), 0) AS INTEGER) AS months_late,
           count(*) AS lines, coalesce(sum(amount), 0) AS added
    FROM ({{order_pairs}})
    WHERE month IS NOT NULL
    GROUP BY ALL
)
