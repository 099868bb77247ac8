-- The result of publish_reports without the column id, whose new values are free.
WITH incoming AS (SELECT * FROM ({{checked_folders}}) WHERE branch = 'main'),
published AS (SELECT * FROM report_registry),
accepted AS (SELECT * FROM ({{title_outcomes}}) WHERE outcome IN ('create', 'update'))
SELECT matched_id AS old_id, title, outcome AS change, description, content, 1 AS api_version,
       {{resources_text}} AS resources
FROM accepted
UNION ALL
SELECT id, title, 'none', description, content, api_version, {{resources_text}}
FROM report_registry
ANTI JOIN (SELECT matched_id AS id FROM accepted) USING (id)
