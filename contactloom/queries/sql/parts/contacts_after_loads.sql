WITH versions AS (
    SELECT * FROM {{stored_contacts}}
    UNION ALL BY NAME
    SELECT
        l.*, n.contact_id, written_at AS created_at, written_at AS updated_at, true AS has_address
    FROM {{loaded_rows}} l LEFT JOIN {{assign_contact_ids}} n ON n.email = l.email
)
SELECT * REPLACE (
    first_value(contact_id) OVER so_far AS contact_id,
    first_value(created_at) OVER so_far AS created_at,
    last_value(principal_phone IGNORE NULLS) OVER so_far AS principal_phone,
    last_value(alterno_phone IGNORE NULLS) OVER so_far AS alterno_phone
)
FROM versions
WINDOW so_far AS (PARTITION BY email ORDER BY batch_no NULLS FIRST)
QUALIFY lead(email) OVER so_far IS NULL
