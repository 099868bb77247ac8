WITH pushes AS (
    SELECT *, occurred_at > lag(occurred_at) OVER (PARTITION BY branch ORDER BY occurred_at)
                            + INTERVAL 15 MINUTE AS after_gap
    FROM (
        SELECT DISTINCT event_id, branch, occurred_at, list_sort({{changed_folders}}) AS names
        FROM repo_events
        WHERE event_type = 'pull_request'
    )
)
SELECT branch, min(occurred_at) AS started_at, max(occurred_at) AS ended_at, count(*) AS pushes,
       len(list_distinct(flatten(list(names)))) AS folders,
       CAST(sum(len(names)) - folders AS BIGINT) AS deploys_saved
FROM (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY branch ORDER BY occurred_at) AS burst
    FROM pushes
)
GROUP BY branch, burst
