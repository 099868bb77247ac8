SELECT *, nullif(count(title) OVER (PARTITION BY title), 0) AS title_copies
FROM (
    SELECT r.id, if(e.edit_id IS NULL, r.title, e.title) AS title,
           if(e.edit_id IS NULL, r.description, e.description) AS description, e.edit_id
    FROM report_registry r
    LEFT JOIN ({{winning_edits}}) e ON e.id = r.id AND e.kind = 'metadata'
)
