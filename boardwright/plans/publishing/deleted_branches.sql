-- The branches whose last push or delete is a delete.
SELECT branch
FROM repo_events
WHERE event_type IN ('pull_request', 'branch_delete')
GROUP BY branch
HAVING last(event_type ORDER BY occurred_at, event_id) = 'branch_delete'
