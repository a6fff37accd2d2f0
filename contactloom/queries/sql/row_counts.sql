SELECT 'states' AS table_name, count(*) AS row_count FROM states
UNION ALL SELECT 'cities', count(*) FROM cities
UNION ALL SELECT 'companies', count(*) FROM companies
UNION ALL SELECT 'departments', count(*) FROM departments
UNION ALL SELECT 'contacts', count(*) FROM contacts
UNION ALL SELECT 'addresses', count(*) FROM addresses
UNION ALL SELECT 'phones', count(*) FROM phones
UNION ALL SELECT 'memberships', count(*) FROM memberships
UNION ALL SELECT 'staged_rows', count(*) FROM staged_rows
UNION ALL SELECT 'upload_files', count(*) FROM upload_files
UNION ALL SELECT 'api_requests', count(*) FROM api_requests
UNION ALL SELECT 'deletions', count(*) FROM deletions
