SELECT
    seq,
    route,
    max(value) FILTER (field = 'param') AS target_email,
    max(value) FILTER (field = 'email') AS email,
    max(value) FILTER (field = 'first_name') AS first_name,
    max(value) FILTER (field = 'last_name') AS last_name,
    max(value) FILTER (field = 'company') AS company,
    max(value) FILTER (field = 'department') AS department,
    max(value) FILTER (field = 'address') AS address,
    max(value) FILTER (field = 'zip') AS zip,
    max(value) FILTER (field = 'city') AS city,
    max(value) FILTER (field IN ('code', 'state_code', 'state')) AS state,
    max(value) FILTER (field = 'kind') AS kind,
    max(value) FILTER (field = 'number') AS number,
    max(value) FILTER (field = 'name') AS name,
    received_at,
    NOT bool_or(fails) AS valid
FROM {{request_fields}}
GROUP BY seq, route, received_at
