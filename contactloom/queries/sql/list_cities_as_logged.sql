WITH named AS (
    SELECT coalesce(city, name) AS name, state AS state_code, min(seq) AS created_by
    FROM {{decided_requests}} WHERE is_placed AND reason IS NULL GROUP BY 1, 2
),
all_cities AS (
    SELECT city_id, name, state_code, NULL::BIGINT AS created_by FROM {{stored_cities}}
    UNION ALL
    SELECT (SELECT coalesce(max(city_id), 0) FROM cities) + row_number() OVER (ORDER BY created_by), *
    FROM named ANTI JOIN {{stored_cities}} USING (name, state_code)
),
asked AS (
    SELECT DISTINCT
        seq,
        upper(param) AS code,
        if(coalesce(regexp_full_match(param, '[A-Za-z]{2}'), true), 200, 422) AS status
    FROM api_requests WHERE route = 'list_cities'
),
answers AS (
    SELECT
        seq,
        row_number() OVER (PARTITION BY seq ORDER BY state_code, name) AS place,
        all_cities.*,
        seq = min(seq) OVER (PARTITION BY code, city_id) AS is_new
    FROM asked JOIN all_cities
        ON status = 200 AND coalesce(code = state_code, true) AND coalesce(created_by < seq, true)
)
SELECT
    seq, status, if(status = 200, coalesce(length, 0), NULL) AS listed,
    place, city_id, name, state_code, created_by
FROM asked
LEFT JOIN (SELECT seq, count(*) AS length FROM answers GROUP BY seq) USING (seq)
LEFT JOIN (FROM answers WHERE is_new) USING (seq)
