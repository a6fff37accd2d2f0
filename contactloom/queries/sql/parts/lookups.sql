WITH texts AS (SELECT DISTINCT seq, route, param AS raw FROM api_requests WHERE route LIKE 'get%')
SELECT
    seq, route, normalized, c.*,
    CASE WHEN normalized IS NULL THEN 422 WHEN c.email IS NULL THEN 404 ELSE 200 END AS status
FROM {{stripped_texts}} LEFT JOIN {{stored_contacts}} c ON c.email = normalized
