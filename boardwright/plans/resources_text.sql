-- The column required_resources as alias=url;alias=url.
coalesce(array_to_string(
    [if(e IS NULL, '', concat(e.alias, '=', e.url)) FOR e IN required_resources], ';'), '')
