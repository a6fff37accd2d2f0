SELECT DISTINCT
    table_name,
    row_id,
    CASE
        WHEN NOT is_stored THEN 'not_found'
        WHEN blocking_rows > 0 THEN 'refused'
        ELSE 'deleted'
    END AS outcome,
    blocking_rows
FROM (
    SELECT
        'states' AS table_name, state_id AS row_id,
        state_id IN (SELECT state_id FROM states) AS is_stored,
        (SELECT count(*) FROM cities WHERE cities.state_id = d.state_id) AS blocking_rows
    FROM deletions d
    UNION ALL
    SELECT
        'departments', department_id,
        department_id IN (SELECT department_id FROM departments),
        (SELECT count(*) FROM memberships WHERE memberships.department_id = d.department_id)
    FROM deletions d
)
WHERE row_id IS NOT NULL
