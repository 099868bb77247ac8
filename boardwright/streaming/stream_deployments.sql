WITH due AS (
    SELECT 'main' AS branch, unnest({{changed_folders}}) AS name
    FROM repo_events
    WHERE event_type = 'merge' AND base_branch = 'main'
    UNION
    SELECT branch, name FROM ({{stream_preview_lifecycle}}) WHERE branch NOT IN ('main', '')
),
published AS (
    SELECT * FROM report_registry
    ANTI JOIN repo_events e ON e.event_type = 'branch_delete' AND e.branch = {{branch_of_title}}
),
titled AS (
    SELECT * REPLACE (if(branch = 'main', title, title || ':' || branch || ' (Preview)') AS title)
    FROM ({{checked_folders}})
),
incoming AS (
    SELECT * FROM titled WHERE nullif(branch, 'main') IS NOT DISTINCT FROM {{branch_of_title}}
),
deployed AS (
    SELECT * FROM ({{title_outcomes}}) SEMI JOIN due USING (branch, name)
    WHERE outcome IN ('create', 'update')
)
SELECT title, description, content, api_version, {{resources_text}} AS resources
FROM (
    SELECT * FROM published p ANTI JOIN deployed d ON d.matched_id = p.id
    UNION ALL BY NAME
    SELECT title, description, content, 1 AS api_version, required_resources FROM deployed
)
