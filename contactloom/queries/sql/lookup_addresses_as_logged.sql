WITH written AS (
    SELECT
        email, seq, address, zip, if(is_placed, city, NULL) AS city,
        if(is_placed, state, NULL) AS state
    FROM {{decided_requests}}
    WHERE reason IS NULL AND route = 'post_address'
    UNION ALL BY NAME
    SELECT email, min(seq) AS seq
    FROM {{contact_requests}} ANTI JOIN contacts USING (email)
    GROUP BY email
)
SELECT
    l.seq,
    if(w.seq IS NULL, l.status, 200) AS status,
    w.seq AS written_by,
    if(w.seq IS NULL, l.address, w.address) AS address,
    if(w.seq IS NULL, l.zip, w.zip) AS zip,
    if(w.seq IS NULL, l.city, w.city) AS city,
    if(w.seq IS NULL, l.state, w.state) AS state
FROM {{lookups}} l ASOF LEFT JOIN written w ON w.email = l.normalized AND l.seq > w.seq
WHERE l.route = 'get_address'
