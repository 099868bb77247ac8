SELECT id, title, description, content, api_version, {{resources_text}} AS resources
FROM report_registry
ANTI JOIN ({{deleted_branches}}) d ON d.branch = {{branch_of_title}}
