SELECT
    state_code, row_number() OVER (PARTITION BY state_code ORDER BY name) AS place, city_id, name,
    requests
FROM {{stored_cities}}
JOIN (
    SELECT upper(param) AS asked, count(DISTINCT seq) AS requests
    FROM api_requests
    WHERE route = 'list_cities' AND regexp_full_match(param, '[A-Za-z]{2}')
    GROUP BY asked
) ON asked = upper(state_code)
