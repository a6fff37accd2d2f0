SELECT contact_id, department_id FROM contacts WHERE department_id IS NOT NULL
UNION SELECT contact_id, department_id FROM memberships
