SELECT
    c.contact_id, c.first_name, c.last_name, c.email, co.name AS company, d.name AS department,
    a.address, a.zip, ci.name AS city, s.code AS state,
    p1.number AS principal_phone, p2.number AS alterno_phone,
    timezone('UTC', c.created_at) AS created_at, timezone('UTC', c.updated_at) AS updated_at,
    a.contact_id IS NOT NULL AS has_address
FROM contacts c
LEFT JOIN companies co USING (company_id)
LEFT JOIN departments d USING (department_id)
LEFT JOIN addresses a ON a.contact_id = c.contact_id
LEFT JOIN cities ci USING (city_id)
LEFT JOIN states s USING (state_id)
LEFT JOIN phones p1 ON p1.contact_id = c.contact_id AND p1.kind = 'principal'
LEFT JOIN phones p2 ON p2.contact_id = c.contact_id AND p2.kind = 'alterno'
