WITH gone_contacts AS (SELECT contact_id FROM deletions),
gone_companies AS (SELECT company_id FROM deletions),
gone_cities AS (SELECT city_id FROM deletions),
gone_states AS (
    SELECT state_id FROM deletions
    EXCEPT SELECT state_id FROM cities ANTI JOIN gone_cities USING (city_id)
),
gone_departments AS (
    SELECT department_id FROM deletions
    EXCEPT SELECT department_id FROM memberships ANTI JOIN gone_contacts USING (contact_id)
),
fates(table_name, deleted, cleared, listed) AS (
    SELECT 'states', state_id IN (FROM gone_states), false,
        state_id IN (SELECT state_id FROM deletions)
    FROM states
    UNION ALL SELECT 'departments', department_id IN (FROM gone_departments), false,
        department_id IN (SELECT department_id FROM deletions)
    FROM departments
    UNION ALL SELECT 'contacts', contact_id IN (FROM gone_contacts),
        company_id IN (FROM gone_companies) OR department_id IN (FROM gone_departments), false
    FROM contacts
    UNION ALL SELECT 'addresses', contact_id IN (FROM gone_contacts),
        city_id IN (FROM gone_cities), false
    FROM addresses
    UNION ALL SELECT 'cities', city_id IN (FROM gone_cities), false, false FROM cities
    UNION ALL SELECT 'companies', company_id IN (FROM gone_companies), false, false FROM companies
    UNION ALL SELECT 'phones', contact_id IN (FROM gone_contacts), false, false FROM phones
    UNION ALL SELECT 'memberships', contact_id IN (FROM gone_contacts), false, false
    FROM memberships
)
SELECT
    t.table_name,
    count(fates.table_name) AS rows_before,
    count(*) FILTER (deleted) AS rows_deleted,
    count(*) FILTER (cleared AND deleted IS NOT TRUE) AS rows_cleared,
    count(*) FILTER (listed AND deleted IS NOT TRUE) AS rows_refused,
    rows_before - rows_deleted AS rows_after
FROM {{table_names}} t LEFT JOIN fates ON fates.table_name = t.table_name
GROUP BY t.table_name
