SELECT
    l.seq,
    if(w.seq IS NULL, l.status, 200) AS status,
    w.seq AS written_by,
    coalesce(w.email, l.email) AS email,
    coalesce(w.first_name, l.first_name) AS first_name,
    coalesce(w.last_name, l.last_name) AS last_name,
    if(w.seq IS NULL, l.company, w.company) AS company,
    if(w.seq IS NULL, l.department, w.department) AS department
FROM {{lookups}} l ASOF LEFT JOIN {{contact_requests}} w ON w.email = l.normalized AND l.seq > w.seq
WHERE l.route = 'get_contact'
