WITH left_contacts AS (SELECT * FROM contacts ANTI JOIN deletions USING (contact_id)),
left_companies AS (SELECT * FROM companies ANTI JOIN deletions USING (company_id)),
left_departments AS (SELECT * FROM departments ANTI JOIN deletions USING (department_id)),
left_cities AS (SELECT * FROM cities ANTI JOIN deletions USING (city_id)),
left_states AS (SELECT * FROM states ANTI JOIN deletions USING (state_id))
SELECT reference_name, missing_id, count(*) AS row_count
FROM (
    SELECT 'cities.state_id' AS reference_name, state_id AS missing_id
    FROM left_cities ANTI JOIN left_states USING (state_id)
    UNION ALL SELECT 'contacts.company_id', company_id
    FROM left_contacts ANTI JOIN left_companies USING (company_id)
    UNION ALL SELECT 'contacts.department_id', department_id
    FROM left_contacts ANTI JOIN left_departments USING (department_id)
    UNION ALL SELECT 'addresses.contact_id', contact_id
    FROM addresses ANTI JOIN left_contacts USING (contact_id)
    UNION ALL SELECT 'addresses.city_id', city_id
    FROM addresses ANTI JOIN left_cities USING (city_id)
    UNION ALL SELECT 'phones.contact_id', contact_id
    FROM phones ANTI JOIN left_contacts USING (contact_id)
    UNION ALL SELECT 'memberships.contact_id', contact_id
    FROM memberships ANTI JOIN left_contacts USING (contact_id)
    UNION ALL SELECT 'memberships.department_id', department_id
    FROM memberships ANTI JOIN left_departments USING (department_id)
)
WHERE missing_id IS NOT NULL
GROUP BY reference_name, missing_id
