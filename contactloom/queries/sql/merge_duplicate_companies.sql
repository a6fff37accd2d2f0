SELECT
    company_id,
    name,
    first_value(company_id) OVER same_letters AS kept_id,
    first_value(name) OVER same_letters AS kept_name,
    staff AS contacts
FROM (
    SELECT
        *,
        regexp_replace(lower(name), '([#%@])|[\x09-\x0D\x85\pZ\pP]', '\1', 'g') AS plain,
        (SELECT count(*) FROM contacts WHERE contacts.company_id = companies.company_id) AS staff
    FROM companies
)
WHERE plain <> ''
WINDOW same_letters AS (PARTITION BY plain ORDER BY staff DESC, company_id)
QUALIFY company_id <> kept_id
