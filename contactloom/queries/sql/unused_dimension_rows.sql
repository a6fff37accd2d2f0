SELECT 'companies' AS table_name, company_id AS row_id, name
FROM companies ANTI JOIN contacts USING (company_id)
UNION ALL
SELECT 'departments', department_id, name
FROM departments ANTI JOIN {{affiliations}} USING (department_id)
UNION ALL SELECT 'cities', city_id, name FROM cities ANTI JOIN addresses USING (city_id)
UNION ALL SELECT 'states', state_id, states.name FROM states ANTI JOIN cities USING (state_id)
