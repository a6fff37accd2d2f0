SELECT contact_id, first_name, last_name, email, company, department, created_at, updated_at
FROM {{contacts_after_loads}}
