SELECT branch, name, error IS NULL AS valid, error
FROM ({{checked_folders}})
