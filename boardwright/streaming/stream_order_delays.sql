SELECT CAST(loaded_at AS DATE) AS day, count(*) AS received,
       count(*) FILTER (days_late IS NULL) AS undated,
       count(*) FILTER (days_late < 0) AS postdated,
       count(*) FILTER (days_late > 3) AS late,
       CAST(max(days_late) AS INTEGER) AS most_days_late
FROM (SELECT *, CAST(loaded_at AS DATE) - CAST(order_date AS DATE) AS days_late FROM sales_orders)
GROUP BY ALL
