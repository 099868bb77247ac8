SELECT DISTINCT edit_id,
       CASE WHEN regexp_full_match(report_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
            THEN lower(report_id) END AS uuid,
       CASE WHEN report_id IS NULL THEN 'missing'
            WHEN uuid IS NULL THEN 'malformed'
            WHEN r.id IS NULL THEN 'unknown'
            ELSE 'known' END AS status
FROM registry_edits
LEFT JOIN report_registry r ON r.id = lower(report_id)
