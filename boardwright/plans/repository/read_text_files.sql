SELECT path, regexp_extract(path, '^reports/([^/]+)/', 1) AS name, content,
       strlen(content) AS size_bytes
FROM report_files
WHERE branch = 'main' AND path = 'reports/' || name || '/' || name || '.tsx'
