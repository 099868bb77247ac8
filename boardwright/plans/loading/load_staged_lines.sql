SELECT *, CAST((SELECT count(*) FROM order_details) + sum(appended) OVER (ORDER BY delivery)
               AS BIGINT) AS table_rows
FROM (
    SELECT CAST(loaded_at AS DATE) AS delivery,
           CAST(sum(copies) AS BIGINT) AS received,
           CAST(sum(copies - 1) AS BIGINT) AS repeats,
           count(*) FILTER (bad_order OR bad_product) AS rejected,
           count(*) FILTER (NOT (bad_order OR bad_product)) AS appended,
           CAST(coalesce(sum(amount) FILTER (NOT (bad_order OR bad_product)), 0) AS DOUBLE) AS revenue
    FROM ({{converted_deliveries}})
    GROUP BY delivery
)
