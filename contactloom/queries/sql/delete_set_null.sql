SELECT
    contact_id,
    if(loses_company, NULL, company_id) AS company_id,
    if(loses_department, NULL, department_id) AS department_id,
    if(city_id IN (SELECT city_id FROM deletions), NULL, city_id) AS city_id,
    if(loses_company OR loses_department, TIMESTAMP '2025-04-01', timezone('UTC', updated_at))
        AS updated_at
FROM (
    SELECT
        *,
        company_id IN (SELECT company_id FROM deletions) AS loses_company,
        department_id IN (
            SELECT department_id FROM deletions EXCEPT SELECT department_id FROM memberships
        ) AS loses_department
    FROM contacts LEFT JOIN addresses USING (contact_id)
)
