SELECT seq, status, contact_id, first_name, last_name, email, company, department
FROM {{lookups}}
WHERE route = 'get_contact'
