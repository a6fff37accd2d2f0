SELECT * FROM {{apply_requests}}
