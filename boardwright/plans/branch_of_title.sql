-- The branch that the column title is a preview of.
nullif(regexp_extract(title, ':([^:]+) \(Preview\)$', 1), '')
