WITH RECURSIVE parents AS (
    SELECT branch, last(base_branch ORDER BY occurred_at, event_id) AS parent
    FROM repo_events
    WHERE event_type = 'pull_request' AND base_branch IS NOT NULL AND branch <> 'main'
    GROUP BY branch
),
rooted AS (
    SELECT branch, parent AS root, 1 AS depth
    FROM parents
    WHERE parent NOT IN (SELECT branch FROM parents)
    UNION ALL
    SELECT p.branch, r.root, r.depth + 1 FROM parents p JOIN rooted r ON p.parent = r.branch
)
SELECT branch, parent, root, depth, root IS NOT DISTINCT FROM 'main' AS reaches_main
FROM parents
LEFT JOIN rooted USING (branch)
