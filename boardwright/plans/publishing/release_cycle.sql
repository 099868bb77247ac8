WITH main AS (
    WITH incoming AS (SELECT * FROM ({{checked_folders}}) WHERE branch = 'main'),
    published AS (SELECT * FROM report_registry)
    {{title_outcomes}}
),
after_main AS (
    SELECT id, title FROM report_registry
    UNION ALL SELECT 'new', title FROM main WHERE outcome = 'create'
),
previews AS (
    WITH incoming AS ({{preview_folders}}),
    published AS (SELECT * FROM after_main)
    {{title_outcomes}}
),
cleanup AS (
    SELECT if({{branch_of_title}} IN ({{deleted_branches}}), 'removed', 'kept') AS outcome
    FROM (SELECT title FROM after_main UNION ALL SELECT title FROM previews WHERE outcome = 'create')
),
outcomes AS (
    SELECT 'main' AS stage, outcome FROM main
    UNION ALL SELECT 'previews', outcome FROM previews
    UNION ALL SELECT 'cleanup', outcome FROM cleanup
),
stages AS (
    SELECT 'main' AS stage, unnest(['create', 'update', 'conflict', 'invalid']) AS outcome,
           (SELECT count(*) FROM after_main) AS registry_rows
    UNION ALL
    SELECT 'previews', unnest(['create', 'update', 'conflict', 'invalid']),
           (SELECT count(*) FROM cleanup)
    UNION ALL
    SELECT 'cleanup', unnest(['removed', 'kept']),
           (SELECT count(*) FROM cleanup WHERE outcome = 'kept')
)
SELECT s.stage, s.outcome, count(o.outcome) AS total, s.registry_rows
FROM stages s
LEFT JOIN outcomes o ON o.stage = s.stage AND o.outcome = s.outcome
GROUP BY s.stage, s.outcome, s.registry_rows
