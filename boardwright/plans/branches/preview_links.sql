-- Each preview with its branch and its Markdown table row.
SELECT id, title, {{branch_of_title}} AS branch,
       '| ' || title || ' | [Open Report](/reports/' || id || ') |' AS line
FROM report_registry
WHERE branch IS NOT NULL
