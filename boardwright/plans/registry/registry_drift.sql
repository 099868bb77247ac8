WITH compared AS (
    SELECT title, count(DISTINCT f.name) AS folders, count(DISTINCT r.id) AS reports,
           bool_or(f.content IS DISTINCT FROM r.content) AS content,
           bool_or(f.description IS DISTINCT FROM r.description) AS description,
           bool_or(f.required_resources IS DISTINCT FROM r.required_resources) AS resources
    FROM (SELECT * FROM ({{checked_folders}}) WHERE branch = 'main' AND error IS NULL) f
    FULL JOIN report_registry r USING (title)
    WHERE NOT ends_with(title, ' (Preview)')
    GROUP BY title
)
SELECT title, folders, reports,
       CASE WHEN folders * reports = 1 THEN content END AS content_differs,
       CASE WHEN folders * reports = 1 THEN description END AS description_differs,
       CASE WHEN folders * reports = 1 THEN resources END AS resources_differ,
       CASE WHEN folders > 1 OR reports > 1 THEN 'conflict'
            WHEN reports = 0 THEN 'unpublished'
            WHEN folders = 0 THEN 'unmanaged'
            WHEN content OR description OR resources THEN 'changed'
            ELSE 'in_sync' END AS status
FROM compared
