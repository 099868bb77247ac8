-- The distinct report folders of the column changed_paths.
list_distinct([nullif(regexp_extract(path, '^reports/([^/]+)/', 1), '')
               FOR path IN coalesce(changed_paths, [])])
