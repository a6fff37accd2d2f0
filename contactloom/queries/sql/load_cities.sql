SELECT *, NULL::BIGINT AS added_in_batch FROM {{stored_cities}}
UNION ALL
SELECT
    (SELECT coalesce(max(city_id), 0) FROM cities)
        + row_number() OVER (ORDER BY min(batch_no), state, city),
    city, state, min(batch_no)
FROM {{loaded_rows}} l ANTI JOIN {{stored_cities}} s ON s.name = l.city AND s.state_code = l.state
WHERE city IS NOT NULL
GROUP BY city, state
