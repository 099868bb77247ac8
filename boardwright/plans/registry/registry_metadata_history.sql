WITH states AS (
    SELECT id, title, description, NULL AS edit_id, NULL AS valid_from FROM report_registry
    UNION
    SELECT r.id, e.title, e.description, edit_id, edited_at
    FROM registry_edits e
    JOIN report_registry r ON r.id = lower(e.report_id)
    WHERE kind = 'metadata'
),
changes AS (
    SELECT * FROM states
    WINDOW in_time AS (PARTITION BY id ORDER BY valid_from NULLS FIRST, edit_id)
    QUALIFY edit_id IS NULL
         OR title IS DISTINCT FROM lag(title) OVER in_time
         OR description IS DISTINCT FROM lag(description) OVER in_time
)
SELECT id, CAST(row_number() OVER in_time AS INTEGER) AS version, title, description, edit_id,
       valid_from, lead(valid_from) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY id ORDER BY valid_from NULLS FIRST, edit_id)
