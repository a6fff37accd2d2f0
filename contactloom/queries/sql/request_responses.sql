WITH decided AS {{decided_requests}},
stored(kind, key, id) AS (
    SELECT 'state', code, state_id FROM states
    UNION ALL SELECT 'city', state_code || name, city_id FROM {{stored_cities}}
    UNION ALL SELECT 'company', name, company_id FROM companies
    UNION ALL SELECT 'department', name, department_id FROM departments
    UNION ALL SELECT 'contact', email, contact_id FROM contacts
),
uses AS (
    SELECT * FROM (
        SELECT
            seq,
            if(route = 'post_state', state, NULL) AS state,
            if(is_placed, decided.state || coalesce(city, name), NULL) AS city,
            if(route = 'post_company', name, company) AS company,
            if(route = 'post_department', name, department) AS department,
            if(route LIKE '%contact', email, NULL) AS contact
        FROM decided WHERE reason IS NULL
    )
    UNPIVOT (key FOR kind IN (state, city, company, department, contact))
),
ids AS (
    SELECT * FROM stored
    UNION ALL
    SELECT
        kind,
        key,
        (SELECT coalesce(max(id), 0) FROM stored WHERE stored.kind = uses.kind)
            + row_number() OVER (PARTITION BY kind ORDER BY min(seq))
    FROM uses ANTI JOIN stored USING (kind, key)
    GROUP BY kind, key
)
SELECT j.seq, j.route, status, (CASE
    WHEN j.reason IS NOT NULL THEN json_object('reason', j.reason, 'bad_fields', bad_fields)
    WHEN uses.kind IS NULL THEN json_object('ok', true)
    WHEN uses.kind = 'state' THEN json_object('state_id', id, 'code', state, 'name', name)
    WHEN uses.kind = 'city' THEN json_object('city_id', id, 'name', name, 'state_code', state)
    WHEN uses.kind = 'contact' THEN to_json(
        struct_pack(contact_id := id, first_name, last_name, email, company, department)
    )
    ELSE json_object(uses.kind || '_id', id, 'name', name)
END)::VARCHAR AS response
FROM decided j
JOIN {{request_outcomes}} USING (seq)
JOIN {{validate_requests}} USING (seq)
LEFT JOIN uses ON uses.seq = j.seq AND uses.kind = split_part(j.route, '_', 2)
LEFT JOIN ids ON ids.kind = uses.kind AND ids.key = uses.key
