WITH acting AS {{contact_requests}},
accepted AS (SELECT * FROM {{decided_requests}} WHERE reason IS NULL),
final_addresses AS (
    SELECT * FROM (
        SELECT email, address, zip, city, state, NULL AS seq FROM {{stored_contacts}}
        UNION ALL
        SELECT email, address, zip, if(is_placed, city, NULL), if(is_placed, state, NULL), seq
        FROM accepted WHERE route = 'post_address'
    )
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY seq DESC NULLS LAST) = 1
),
final_phones AS (
    SELECT * FROM (
        SELECT email, kind, number, NULL AS seq FROM phones JOIN contacts USING (contact_id)
        UNION ALL SELECT email, kind, number, seq FROM accepted WHERE route = 'post_phone'
    )
    QUALIFY row_number() OVER (PARTITION BY email, kind ORDER BY seq DESC NULLS LAST) = 1
)
SELECT
    contact_id, first_name, last_name, email, company, department, address, zip, city, state,
    phone_list
FROM {{contacts_after_requests}}
LEFT JOIN final_addresses USING (email)
LEFT JOIN (
    SELECT email, string_agg(kind || '=' || number, ';' ORDER BY kind) AS phone_list
    FROM final_phones GROUP BY email
) USING (email)
