SELECT branch, path, array_to_string(pieces, '') AS content,
       CAST(len(pieces) - 1 AS INTEGER) AS removed,
       contains(array_to_string(pieces, ''), 'export const REQUIRED_DATABASES') AS marker_left
FROM (
    SELECT branch, path,
           regexp_split_to_array(content, 'export const REQUIRED_DATABASES.*\n') AS pieces
    FROM report_files
    WHERE ends_with(path, '.tsx')
)
