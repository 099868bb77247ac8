SELECT title, r.id, count(r.id) OVER (PARTITION BY title) AS matches, folders
FROM (
    SELECT title, count(*) AS folders
    FROM ({{parsed_manifests}})
    WHERE branch = 'main' AND title IS NOT NULL
    GROUP BY title
)
LEFT JOIN report_registry r USING (title)
