WITH RECURSIVE personal AS (
    SELECT * FROM (
        SELECT DISTINCT contact_id, regexp_replace(number, '[^0-9]', '', 'g') AS digits FROM phones
    )
    WHERE length(digits) >= 7
    QUALIFY count(*) OVER (PARTITION BY digits) <= 10
),
link_keys AS (
    SELECT contact_id, digits, lower(first_name) AS text
    FROM personal JOIN contacts USING (contact_id) WHERE first_name <> ''
    UNION ALL SELECT contact_id, 'email', lower(email) FROM contacts
),
links AS (
    SELECT a.contact_id AS here, b.contact_id AS there
    FROM link_keys a JOIN link_keys b USING (digits, text)
),
reached(contact_id, member) AS (
    SELECT contact_id, contact_id FROM contacts
    UNION SELECT contact_id, there FROM reached JOIN links ON here = member
)
SELECT contact_id, min(member) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY contact_id
