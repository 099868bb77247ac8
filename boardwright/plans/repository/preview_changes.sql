WITH changed AS (
    SELECT b.branch, b.path, if(m.path IS NULL, 'added', 'modified') AS status,
           b.content, m.content AS original
    FROM report_files b
    LEFT JOIN report_files m ON m.path = b.path AND m.branch = 'main'
    WHERE b.branch <> 'main' AND b.content IS DISTINCT FROM m.content
),
surplus AS (
    SELECT branch, path, sum(sign) AS more
    FROM (
        SELECT branch, path, 1 AS sign, unnest(regexp_extract_all(content, '.*\n|.+')) AS line
        FROM changed
        UNION ALL
        SELECT branch, path, -1, unnest(regexp_extract_all(original, '.*\n|.+')) FROM changed
    )
    GROUP BY branch, path, rtrim(line, chr(10))
)
SELECT branch, path, status,
       CAST(coalesce(sum(more) FILTER (more > 0), 0) AS BIGINT) AS lines_added,
       CAST(coalesce(-sum(more) FILTER (more < 0), 0) AS BIGINT) AS lines_removed
FROM changed
LEFT JOIN surplus USING (branch, path)
GROUP BY ALL
