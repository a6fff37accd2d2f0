SELECT * FROM (
    SELECT contact_id, kind, number, NULL::BIGINT AS last_seq FROM phones
    UNION ALL
    SELECT contact_id, kind, number, seq
    FROM {{parse_requests}} JOIN contacts USING (email)
    WHERE route = 'post_phone'
)
QUALIFY row_number() OVER (PARTITION BY contact_id, kind ORDER BY last_seq DESC NULLS LAST) = 1
