SELECT id, title, description, content, api_version, {{resources_text}} AS resources, edit_id
FROM (
    SELECT r.id, r.title, r.description, e.edit_id,
           if(e.edit_id IS NULL, r.content, e.content) AS content,
           if(e.edit_id IS NULL, r.api_version, 1) AS api_version,
           if(e.edit_id IS NULL, r.required_resources, e.required_resources) AS required_resources
    FROM report_registry r
    LEFT JOIN ({{winning_edits}}) e ON e.id = r.id AND e.kind = 'content'
)
