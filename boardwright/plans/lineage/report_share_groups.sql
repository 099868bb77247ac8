WITH RECURSIVE uses AS (
    SELECT id, unnest(list_distinct([e.url FOR e IN required_resources])) AS url FROM report_registry
),
links AS (SELECT DISTINCT a.url, b.url AS other FROM uses a JOIN uses b USING (id)),
reach AS (
    SELECT url, min(id) AS id FROM uses GROUP BY url
    UNION
    SELECT other, id FROM reach JOIN links USING (url)
),
members AS (
    SELECT r.id, uses.url, coalesce(smallest.id, r.id) AS group_id
    FROM report_registry r
    LEFT JOIN uses USING (id)
    LEFT JOIN (SELECT url, min(id) AS id FROM reach GROUP BY url) smallest ON smallest.url = uses.url
)
SELECT DISTINCT id, group_id,
       count(DISTINCT id) OVER (PARTITION BY group_id) AS group_reports,
       count(DISTINCT url) OVER (PARTITION BY group_id) AS group_shares
FROM members
