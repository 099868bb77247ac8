SELECT id, title, {{resources_text}} AS resources, replaced
FROM (
    SELECT id, title,
           CAST(coalesce(len([1 FOR e IN r.required_resources IF e.url = 'share:trade/core']), 0)
                AS INTEGER) AS replaced,
           [if(e.url = 'share:trade/core', {'url': 'share:trade/core-v2', 'alias': e.alias}, e)
            FOR e IN r.required_resources] AS required_resources
    FROM report_registry r
)
