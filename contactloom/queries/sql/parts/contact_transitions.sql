SELECT
    email, batch_no, written_at, tracked,
    lag(tracked) OVER (PARTITION BY email ORDER BY batch_no NULLS FIRST) AS previous
FROM (
    SELECT
        email, batch_no, coalesce(written_at, updated_at) AS written_at,
        struct_pack(first_name, last_name, company, department, address, zip, city, state)
            AS tracked
    FROM (SELECT * FROM {{stored_contacts}} UNION ALL BY NAME SELECT * FROM {{loaded_rows}})
)
