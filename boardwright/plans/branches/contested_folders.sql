SELECT name, branch, count(*) OVER (PARTITION BY name) AS branches
FROM (
    SELECT DISTINCT unnest({{changed_folders}}) AS name, branch
    FROM repo_events push
    WHERE event_type = 'pull_request' AND NOT EXISTS (
        SELECT 1 FROM repo_events later
        WHERE later.branch = push.branch AND later.event_type IN ('merge', 'branch_delete')
          AND (later.occurred_at, later.event_id) > (push.occurred_at, push.event_id)
    )
)
QUALIFY branches > 1
