-- Each folder's manifest with its members, where they have the right JSON type.
WITH documents AS (
    SELECT branch, regexp_extract(path, '^reports/([^/]+)/', 1) AS name,
           CASE WHEN json_valid(content) AND NOT regexp_matches(
                    regexp_replace(content, '"(\\.|[^"\\])*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
                THEN content ELSE 'null' END::JSON AS document
    FROM report_files
    WHERE regexp_full_match(path, 'reports/[^/]+/report_metadata\.json')
),
members AS (
    SELECT branch, name, json_type(document) = 'OBJECT' AS parsed,
           [CASE WHEN json_type(document, member) = 'VARCHAR' THEN document ->> member END
            FOR member IN ['$.id', '$.title', '$.description']] AS texts,
           CASE WHEN json_type(document, '$.requiredResources') = 'ARRAY'
                THEN json_extract(document, '$.requiredResources[*]') END AS entries
    FROM documents
)
SELECT branch, name, parsed, texts[1] AS id, texts[2] AS title, texts[3] AS description,
       CAST(len(entries) AS INTEGER) AS resource_count,
       CASE WHEN len([1 FOR e IN entries IF json_type(e, '$.url') = 'VARCHAR'
                                        AND json_type(e, '$.alias') = 'VARCHAR']) = len(entries)
            THEN [{'url': e ->> '$.url', 'alias': e ->> '$.alias'} FOR e IN entries]
       END AS required_resources
FROM members
