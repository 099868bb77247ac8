-- Whether the table with the lower-case name `parts` can be read through the resource `entry`.
CASE WHEN entry IS NULL THEN 'undeclared_alias'
     WHEN NOT EXISTS (SELECT 1 FROM share_tables s WHERE s.url = entry.url) THEN 'unknown_share'
     WHEN NOT EXISTS (
         SELECT 1 FROM share_tables s
         WHERE s.url = entry.url AND regexp_full_match(s.schema_name || s.table_name, '\w+')
           AND lower(s.schema_name) = parts[2] AND lower(s.table_name) = parts[3]
     ) THEN 'unknown_table'
     ELSE 'ok' END
