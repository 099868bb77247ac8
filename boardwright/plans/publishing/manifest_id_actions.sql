-- The result of fill_manifest_ids without the columns that hold new ids, whose values are free.
WITH incoming AS (SELECT * FROM ({{checked_folders}}) WHERE branch = 'main'),
published AS (SELECT * FROM report_registry)
SELECT name, outcome,
       CASE WHEN outcome IN ('conflict', 'invalid') THEN 'skipped'
            WHEN coalesce(m.id, '') = '' THEN 'filled'
            WHEN lower(m.id) = matched_id THEN 'kept'
            ELSE 'mismatch' END AS action,
       m.id AS old_id, matched_id
FROM ({{title_outcomes}})
JOIN ({{parsed_manifests}}) m USING (branch, name)
