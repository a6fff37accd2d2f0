WITH belonging AS (
    SELECT
        co.name AS company,
        d.name AS department,
        c.department_id IS NOT DISTINCT FROM a.department_id AS is_primary,
        EXISTS (
            SELECT 1 FROM memberships m
            WHERE m.contact_id = a.contact_id AND m.department_id = a.department_id
        ) AS is_member,
        EXISTS (
            SELECT 1 FROM memberships m
            WHERE m.contact_id = a.contact_id AND m.department_id <> a.department_id
        ) AS has_another
    FROM {{affiliations}} a
    JOIN contacts c ON c.contact_id = a.contact_id
    JOIN departments d ON d.department_id = a.department_id
    LEFT JOIN companies co USING (company_id)
)
SELECT
    company,
    department,
    count(*) FILTER (is_primary) AS primary_count,
    count(*) FILTER (is_member) AS member_count,
    count(*) FILTER (is_primary AND NOT is_member) AS primary_only,
    count(*) FILTER (is_member AND has_another) AS shared_members
FROM belonging
GROUP BY company, department
