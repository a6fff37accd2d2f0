SELECT table_name, folded_key, count(*) AS row_count, min(id) AS lowest_id
FROM (
    SELECT 'contacts' AS table_name, lower(email) AS folded_key, contact_id AS id FROM contacts
    UNION ALL SELECT 'companies', lower(name), company_id FROM companies
    UNION ALL SELECT 'departments', lower(name), department_id FROM departments
    UNION ALL SELECT 'cities', state_code || ':' || lower(name), city_id FROM {{stored_cities}}
)
GROUP BY table_name, folded_key
HAVING row_count > 1
