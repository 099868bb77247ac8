SELECT branch, name, CAST(generate_subscripts(required_resources, 1) AS INTEGER) AS position,
       unnest(required_resources, recursive := true)
FROM ({{parsed_manifests}})
