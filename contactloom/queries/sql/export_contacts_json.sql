SELECT
    contact_id,
    to_json(struct_pack(contact_id, first_name, last_name, email, company, department))::VARCHAR
        AS json_line
FROM {{stored_contacts}}
