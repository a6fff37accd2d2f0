SELECT
    seq,
    route,
    NOT bool_or(fails) AS valid,
    if(is_object, string_agg(field, ',' ORDER BY field) FILTER (fails), 'body') AS bad_fields
FROM {{request_fields}}
GROUP BY seq, route, is_object
