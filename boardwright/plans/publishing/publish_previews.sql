WITH incoming AS ({{preview_folders}}),
published AS (SELECT * FROM report_registry)
SELECT branch, name, CASE WHEN error IS NULL THEN title END AS preview_title, outcome, matched_id,
       CASE WHEN outcome IN ('create', 'update') THEN content END AS content
FROM ({{title_outcomes}})
