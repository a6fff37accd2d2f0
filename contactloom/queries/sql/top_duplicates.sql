SELECT
    batch_no,
    (row_number() OVER (PARTITION BY batch_no ORDER BY row_count DESC, email NULLS LAST))::INTEGER
        AS place,
    email,
    row_count
FROM {{duplicate_emails}}
QUALIFY place <= 5
