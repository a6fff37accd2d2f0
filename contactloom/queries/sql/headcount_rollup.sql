SELECT
    CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS scope,
    state,
    city,
    count(*) AS contact_count,
    count(DISTINCT company) AS company_count,
    count(*) FILTER (contact_id IN (SELECT contact_id FROM phones)) AS with_phone
FROM {{stored_contacts}}
GROUP BY ROLLUP (state, city)
