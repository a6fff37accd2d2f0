SELECT * FROM (
    SELECT contact_id, address, zip, city, state, NULL::BIGINT AS last_seq
    FROM {{stored_contacts}} WHERE has_address
    UNION ALL
    SELECT contact_id, address, zip, if(is_placed, city, NULL), if(is_placed, state, NULL), seq
    FROM (
        SELECT *, coalesce(city <> '' AND state IS NOT NULL, false) AS is_placed
        FROM {{parse_requests}} WHERE route = 'post_address'
    )
    JOIN contacts USING (email)
    WHERE NOT is_placed OR state IN (SELECT code FROM states)
)
QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY last_seq DESC NULLS LAST) = 1
