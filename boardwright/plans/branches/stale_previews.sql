SELECT id, title, branch,
       CASE WHEN event_type IS NULL THEN 'unknown_branch'
            WHEN event_type = 'branch_delete' THEN 'deleted'
            WHEN event_type = 'merge' THEN 'merged'
            WHEN occurred_at < TIMESTAMP '2024-04-12' - INTERVAL 30 DAY THEN 'idle' END AS reason,
       occurred_at AS last_event_at
FROM ({{preview_links}})
LEFT JOIN (
    SELECT * FROM repo_events
    WHERE event_type IN ('pull_request', 'merge', 'branch_delete')
    QUALIFY row_number() OVER (PARTITION BY branch ORDER BY occurred_at DESC, event_id DESC) = 1
) USING (branch)
WHERE reason IS NOT NULL
