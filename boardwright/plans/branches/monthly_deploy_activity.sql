WITH events AS (
    SELECT DISTINCT event_id, branch, occurred_at, {{changed_folders}} AS names,
           event_type = 'pull_request' AS is_push, event_type = 'branch_delete' AS is_delete,
           event_type = 'merge' AND base_branch = 'main' AS is_release
    FROM repo_events
)
SELECT strftime(m.month, '%Y-%m') AS month,
       CAST(coalesce(sum(len(names)) FILTER (is_push), 0) AS BIGINT) AS previews,
       CAST(coalesce(sum(len(names)) FILTER (is_release), 0) AS BIGINT) AS releases,
       coalesce(len(list_distinct(flatten(list(names) FILTER (is_push OR is_release)))), 0) AS folders,
       count(DISTINCT branch) FILTER (is_push) AS branches,
       count(*) FILTER (is_delete) AS deletes
FROM ({{trailing_months}}) m
LEFT JOIN events ON date_trunc('month', occurred_at) = m.month
GROUP BY m.month
