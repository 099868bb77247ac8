WITH due AS (
    SELECT DISTINCT unnest({{changed_folders}}) AS name
    FROM repo_events
    WHERE event_type = 'merge' AND base_branch = 'main'
),
incoming AS (SELECT * FROM ({{checked_folders}}) SEMI JOIN due USING (name) WHERE branch = 'main'),
published AS (SELECT * FROM report_registry)
SELECT name, coalesce(outcome, 'missing') AS outcome,
       CASE WHEN error IS NULL THEN title END AS title,
       CASE WHEN error IS NULL THEN matches END AS matches, matched_id
FROM due
LEFT JOIN ({{title_outcomes}}) USING (name)
