SELECT
    email, first_name, last_name, company, department, last_writer, updated_at,
    count(step) OVER (PARTITION BY email) AS writes
FROM (
    SELECT *, 'stored' AS last_writer FROM {{stored_contacts}}
    UNION ALL BY NAME
    SELECT *, 'load' AS last_writer, written_at AS updated_at, batch_no AS step FROM {{loaded_rows}}
    UNION ALL BY NAME
    SELECT *, 'request' AS last_writer, received_at AS updated_at, seq AS step
    FROM {{contact_requests}}
)
QUALIFY row_number() OVER (
    PARTITION BY email ORDER BY step IS NULL, updated_at DESC, last_writer = 'load', step DESC
) = 1
