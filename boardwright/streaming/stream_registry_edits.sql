SELECT id, m.title, m.description, c.content, c.api_version, c.resources,
       c.edit_id AS content_edit_id, m.edit_id AS metadata_edit_id
FROM ({{update_content}}) c
JOIN ({{update_metadata}}) m USING (id)
