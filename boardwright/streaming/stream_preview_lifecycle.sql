SELECT branch, name, count(DISTINCT event_id) AS deploys,
       min(occurred_at) AS first_at, max(occurred_at) AS last_at
FROM (
    SELECT *, unnest({{changed_folders}}) AS name
    FROM repo_events push
    WHERE event_type = 'pull_request' AND NOT EXISTS (
        SELECT 1 FROM repo_events later
        WHERE later.branch = push.branch AND later.event_type = 'branch_delete'
          AND (later.occurred_at, later.event_id) > (push.occurred_at, push.event_id)
    )
)
GROUP BY ALL
