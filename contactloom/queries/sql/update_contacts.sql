WITH acting AS (SELECT * FROM {{contact_requests}} WHERE route = 'put_contact')
SELECT
    seq,
    CASE
        WHEN NOT valid THEN 'invalid_field'
        WHEN a.email IS NULL THEN 'key_mismatch'
        WHEN added_by = seq THEN 'inserted'
        ELSE 'updated'
    END AS outcome,
    c.contact_id, a.first_name, a.last_name, a.email, a.company, a.department
FROM {{request_records}} r
LEFT JOIN acting a USING (seq)
LEFT JOIN {{contacts_after_requests}} c ON c.email = a.email
WHERE r.route = 'put_contact'
