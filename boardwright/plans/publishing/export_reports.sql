SELECT id, title, description, content, {{resources_text}} AS resources
FROM report_registry
WHERE content IS NOT NULL
