WITH writes AS (
    SELECT seq AS written_by, first_name, last_name, email, company, department
    FROM {{contact_requests}}
),
versions AS (
    SELECT NULL::BIGINT AS written_by, first_name, last_name, email, company, department
    FROM {{contacts_flat}}
    UNION ALL FROM writes
),
ids AS (
    SELECT email, NULL::BIGINT AS created_by, contact_id FROM contacts
    UNION ALL
    SELECT
        email,
        min(written_by),
        (SELECT coalesce(max(contact_id), 0) FROM contacts) + row_number() OVER (ORDER BY min(written_by))
    FROM writes ANTI JOIN contacts USING (email) GROUP BY email
),
asked AS (
    SELECT DISTINCT seq, coalesce(page_limit, 20) AS size, coalesce(page_offset, 0) AS skipped
    FROM api_requests WHERE route = 'list_contacts'
),
pages AS (
    SELECT seq, row_number() OVER (PARTITION BY seq ORDER BY contact_id) - skipped AS place, contact_id, email
    FROM asked JOIN ids ON coalesce(created_by < seq, true)
    WHERE skipped >= 0
    QUALIFY place BETWEEN 1 AND size
),
shown AS (
    SELECT * FROM pages JOIN versions USING (email)
    WHERE coalesce(written_by < seq, true)
    QUALIFY row_number() OVER (PARTITION BY seq, email ORDER BY written_by DESC NULLS LAST) = 1
)
SELECT
    seq, if(size < 0 OR skipped < 0, 500, 200) AS status,
    place, contact_id, first_name, last_name, email, company, department
FROM asked LEFT JOIN shown USING (seq)
