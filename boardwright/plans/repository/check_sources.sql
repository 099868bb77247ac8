WITH valid AS (SELECT * FROM ({{checked_folders}}) WHERE error IS NULL),
named AS (
    SELECT DISTINCT branch, name, required_resources,
           lower(unnest(regexp_extract_all(content, '"\w+"\."\w+"\."\w+"'))) AS subject
    FROM valid
),
declared AS (
    SELECT *, [e FOR e IN required_resources
               IF regexp_full_match(e.alias, '\w+') AND lower(e.alias) = parts[1]][1] AS entry
    FROM (SELECT *, string_split(trim(subject, '"'), '"."') AS parts FROM named)
),
aliases AS (
    SELECT branch, name, translate(unnest(required_resources).alias,
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS subject
    FROM valid
),
findings AS (
    SELECT branch, name, 'no_default_export' AS rule, '' AS subject FROM valid
    WHERE NOT regexp_matches(content, '\bexport\s+default\b|\bexport\s*\{[^}]*\bdefault\s*[,}]')
    UNION ALL
    SELECT branch, name, 'declaration_survives', '' FROM valid
    WHERE contains(content, 'export const REQUIRED_DATABASES')
    UNION ALL
    SELECT branch, name, 'unused_resource', subject
    FROM (SELECT * FROM aliases EXCEPT SELECT branch, name, parts[1] FROM declared)
    UNION ALL
    SELECT branch, name, {{table_status}}, subject FROM declared
)
SELECT *, NOT bool_or(branch = 'main') OVER (PARTITION BY name, rule, subject) AS is_new
FROM findings
WHERE rule <> 'ok'
