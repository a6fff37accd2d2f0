WITH known AS (
    SELECT email, NULL AS since FROM contacts
    UNION ALL SELECT email, batch_no FROM {{assign_contact_ids}}
),
listed AS (
    SELECT c.email, d.name AS department, NULL AS batch_no
    FROM memberships m
    JOIN contacts c USING (contact_id)
    JOIN departments d ON d.department_id = m.department_id
    UNION ALL
    SELECT known.email, r.department, batch_no
    FROM {{cleaned_rows}} r
    JOIN {{accepted_batches}} USING (batch_no)
    JOIN known ON lower(known.email) = r.email_key
    WHERE r.department <> '' AND (since IS NULL OR since <= batch_no)
)
SELECT email, department, first(batch_no ORDER BY batch_no NULLS FIRST) AS added_in_batch
FROM listed
GROUP BY email, department
