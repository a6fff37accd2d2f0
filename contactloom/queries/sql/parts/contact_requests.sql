SELECT seq, route, received_at, email, first_name, last_name, company, department
FROM {{request_records}}
WHERE valid AND (route = 'post_contact' OR target_email = email)
