SELECT
    seq,
    route,
    CASE
        WHEN reason IS NULL THEN if(route = 'put_contact', 200, 201)
        WHEN reason = 'invalid_field' THEN 422
        WHEN reason = 'unknown_contact' THEN 404
        ELSE 400
    END AS status,
    reason
FROM {{decided_requests}}
