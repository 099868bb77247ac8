SELECT branch, count(*) AS previews, string_agg(line, chr(10) ORDER BY title, id) AS body
FROM ({{preview_links}})
GROUP BY branch
