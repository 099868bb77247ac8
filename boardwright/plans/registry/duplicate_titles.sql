SELECT id, title, copies, count(DISTINCT same_as) OVER (PARTITION BY title) AS variants, same_as
FROM (
    SELECT id, title, count(title) OVER (PARTITION BY title) AS copies,
           min(id) OVER (PARTITION BY title, description, content, api_version, required_resources)
               AS same_as
    FROM report_registry
)
WHERE copies > 1
