-- The contacts after the enclosing statement's table "acting" of accepted contact requests.
WITH added AS (
    SELECT
        email,
        (SELECT coalesce(max(contact_id), 0) FROM contacts)
            + row_number() OVER (ORDER BY min(seq)) AS contact_id
    FROM acting
    WHERE email NOT IN (SELECT email FROM contacts)
    GROUP BY email
)
SELECT
    first_value(contact_id) OVER so_far AS contact_id, first_name, last_name, email, company,
    department, first_value(created_at) OVER so_far AS created_at, updated_at,
    first_value(seq) OVER so_far AS added_by
FROM (
    SELECT * FROM {{stored_contacts}}
    UNION ALL BY NAME
    SELECT *, received_at AS created_at, received_at AS updated_at
    FROM acting LEFT JOIN added USING (email)
)
WINDOW so_far AS (PARTITION BY email ORDER BY seq NULLS FIRST)
QUALIFY lead(email) OVER so_far IS NULL
