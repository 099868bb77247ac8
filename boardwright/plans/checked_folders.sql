-- Each report folder with its manifest, its source, the source as published, and its first fault.
SELECT f.branch, f.name, m.title, m.description, m.required_resources, s.content AS source,
       regexp_replace(s.content, 'export const REQUIRED_DATABASES.*\n', '', 'g') AS content,
       CASE WHEN m.parsed IS NULL THEN 'no_manifest'
            WHEN NOT m.parsed THEN 'bad_json'
            WHEN m.title IS NULL THEN 'no_title'
            WHEN coalesce(m.resource_count, 0) = 0 THEN 'no_resources'
            WHEN m.required_resources IS NULL THEN 'bad_resource'
            WHEN s.content IS NULL THEN 'no_source' END AS error
FROM (
    SELECT DISTINCT branch, regexp_extract(path, '^reports/([^/]+)/', 1) AS name FROM report_files
) f
LEFT JOIN ({{parsed_manifests}}) m ON m.branch = f.branch AND m.name = f.name
LEFT JOIN report_files s
    ON s.branch = f.branch AND s.path = 'reports/' || f.name || '/' || f.name || '.tsx'
WHERE f.name <> ''
