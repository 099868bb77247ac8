SELECT name, parsed, id, title, description, resource_count
FROM ({{parsed_manifests}})
WHERE branch = 'main'
