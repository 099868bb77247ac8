-- The last edit of each kind for each report id.
SELECT DISTINCT lower(report_id) AS id, *
FROM registry_edits edit
WHERE NOT EXISTS (
    SELECT 1 FROM registry_edits later
    WHERE lower(later.report_id) = lower(edit.report_id) AND later.kind = edit.kind
      AND (later.edited_at, later.edit_id) > (edit.edited_at, edit.edit_id)
)
