WITH folders AS (
    SELECT branch, name, CASE WHEN error IS NULL THEN title END AS title FROM ({{checked_folders}})
),
on_main AS (SELECT * FROM folders WHERE branch = 'main'),
sole_reports AS (SELECT title, min(id) AS id FROM report_registry GROUP BY title HAVING count(*) = 1),
judged AS (
    SELECT f.*, m.title AS main_title,
           CASE WHEN f.title IS NULL THEN 'invalid'
                WHEN count(*) OVER (PARTITION BY f.branch, f.title) > 1 THEN 'conflict'
                WHEN f.title IN (SELECT title FROM sole_reports) THEN 'update'
                WHEN f.title IN (SELECT title FROM report_registry) THEN 'conflict'
                ELSE 'create' END AS outcome
    FROM folders f
    LEFT JOIN on_main m ON m.name = f.name
    WHERE f.branch NOT IN ('main', '')
)
SELECT *,
       (SELECT id FROM sole_reports r WHERE r.title = j.title AND j.outcome = 'update') AS matched_id,
       (SELECT id FROM sole_reports r WHERE r.title = j.main_title AND r.title <> j.title) AS orphaned_id,
       (SELECT count(*) FROM on_main m WHERE m.title = j.title AND m.name <> j.name) AS rival_folders
FROM judged j
