SELECT
    email, first_name, last_name, company, department, seq AS last_seq, received_at AS updated_at,
    count(*) OVER (PARTITION BY email) AS requests
FROM {{contact_requests}}
QUALIFY seq = max(seq) OVER (PARTITION BY email)
