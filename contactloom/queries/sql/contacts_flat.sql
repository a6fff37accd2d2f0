SELECT contact_id, first_name, last_name, email, company, department, address, zip, city, state
FROM {{stored_contacts}}
