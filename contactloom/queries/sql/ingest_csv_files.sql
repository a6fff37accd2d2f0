WITH staged_rows AS {{files_as_batches}}
SELECT
    contact_id, first_name, last_name, email, company, department, address, zip, city, state,
    principal_phone, alterno_phone, updated_at
FROM {{contacts_after_loads}}
