-- The folders of all branches but main, under their preview titles.
SELECT * REPLACE (title || ':' || branch || ' (Preview)' AS title)
FROM ({{checked_folders}})
WHERE branch NOT IN ('main', '')
