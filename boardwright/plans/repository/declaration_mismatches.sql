WITH declarations AS (
    SELECT branch, name, required_resources,
           unnest(regexp_extract_all(source, '(?s)export const REQUIRED_DATABASES.*?\]')) AS text
    FROM ({{checked_folders}})
    WHERE error IS NULL
),
mentions AS (
    SELECT branch, name, unnest(required_resources, recursive := true), 'manifest' AS side
    FROM declarations
    UNION ALL
    SELECT branch, name,
           unnest(regexp_extract_all(text, 'path:\s*"([^"]*)",\s*alias:\s*"([^"]*)"', 1)),
           unnest(regexp_extract_all(text, 'path:\s*"([^"]*)",\s*alias:\s*"([^"]*)"', 2)),
           'source'
    FROM declarations
)
SELECT branch, name, url, alias, min(side) AS only_in
FROM mentions
GROUP BY ALL
HAVING count(DISTINCT side) = 1
