SELECT branch, page, pages, count(*) AS previews,
       string_agg(line, chr(10) ORDER BY title, id) AS body
FROM (
    SELECT *, (row_number() OVER (PARTITION BY branch ORDER BY title, id) + 199) // 200 AS page,
           (count(*) OVER (PARTITION BY branch) + 199) // 200 AS pages
    FROM ({{preview_links}})
)
GROUP BY ALL
