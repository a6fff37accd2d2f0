SELECT
    first_name, last_name, company AS company_name, address, city, state, zip,
    principal_phone AS phone1, alterno_phone AS phone2, email, departments.name AS department
FROM {{stored_contacts}}
LEFT JOIN {{affiliations}} USING (contact_id)
LEFT JOIN departments USING (department_id)
