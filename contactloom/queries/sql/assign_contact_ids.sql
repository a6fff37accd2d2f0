SELECT
    email,
    min(batch_no) AS batch_no,
    (SELECT coalesce(max(contact_id), 0) FROM contacts)
        + row_number() OVER (ORDER BY min(batch_no), email) AS contact_id
FROM {{loaded_rows}}
WHERE email NOT IN (SELECT email FROM contacts)
GROUP BY email
