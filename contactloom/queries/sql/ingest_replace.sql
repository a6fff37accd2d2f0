WITH last_batch AS (SELECT max(batch_no) AS batch_no FROM {{accepted_batches}})
SELECT
    contact_id, first_name, last_name, email, company, department, address, zip, city, state,
    principal_phone, alterno_phone
FROM (
    SELECT *, row_number() OVER (ORDER BY email) AS contact_id
    FROM {{loaded_rows}} JOIN last_batch USING (batch_no)
    UNION ALL BY NAME
    SELECT * FROM {{stored_contacts}} WHERE (SELECT batch_no FROM last_batch) IS NULL
)
