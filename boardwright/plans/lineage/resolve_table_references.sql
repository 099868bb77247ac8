WITH named AS (
    SELECT id, required_resources, string_split(lower(trim(name, '"')), '"."') AS parts,
           CAST(count(*) AS INTEGER) AS mentions
    FROM (
        SELECT *, unnest(regexp_extract_all(content, '"\w+"\."\w+"\."\w+"')) AS name
        FROM report_registry
    )
    GROUP BY ALL
),
declared AS (
    SELECT *, [e FOR e IN required_resources
               IF regexp_full_match(e.alias, '\w+') AND lower(e.alias) = parts[1]][1] AS entry
    FROM named
)
SELECT id, parts[1] AS alias, parts[2] AS schema_name, parts[3] AS table_name, mentions, entry.url,
       {{table_status}} AS status
FROM declared
