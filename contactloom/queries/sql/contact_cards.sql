SELECT f.*, coalesce(phone_list, []) AS phone_list, coalesce(member_of, []) AS member_of
FROM {{contacts_flat}} f
LEFT JOIN (
    SELECT contact_id, list(struct_pack(kind, number) ORDER BY kind) AS phone_list
    FROM phones GROUP BY contact_id
) USING (contact_id)
LEFT JOIN (
    SELECT contact_id, list(name ORDER BY name) AS member_of
    FROM memberships JOIN departments USING (department_id) GROUP BY contact_id
) USING (contact_id)
