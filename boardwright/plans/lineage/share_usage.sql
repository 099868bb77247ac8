WITH listed AS (
    SELECT url, count(DISTINCT id) FILTER (branch IS NULL) AS reports,
           count(DISTINCT id) FILTER (branch IS NOT NULL) AS previews,
           count(DISTINCT alias) AS aliases
    FROM (
        SELECT id, {{branch_of_title}} AS branch, unnest(required_resources, recursive := true)
        FROM report_registry
    )
    WHERE url IS NOT NULL
    GROUP BY url
)
SELECT url, coalesce(reports, 0) AS reports, coalesce(previews, 0) AS previews,
       coalesce(aliases, 0) AS aliases, coalesce(tables, 0) AS table_count,
       CASE WHEN tables IS NULL THEN 'withdrawn' WHEN reports IS NULL THEN 'unused' ELSE 'used' END
           AS status
FROM listed
FULL JOIN (SELECT url, count(*) AS tables FROM share_tables GROUP BY url) USING (url)
