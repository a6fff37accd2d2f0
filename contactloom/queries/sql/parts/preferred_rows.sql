-- The first row of each batch and email in the enclosing statement's table "counted".
SELECT * REPLACE (nullif(department, '') AS department)
FROM (
    SELECT * FROM counted
    QUALIFY row_number() OVER (
        PARTITION BY batch_no, email_key
        ORDER BY
            coalesce(department, '') = '', dept_count DESC, department NULLS LAST,
            coalesce(company_name, '') = '', coalesce(address, '') = '',
            email, first_name NULLS LAST, last_name NULLS LAST, company_name NULLS LAST,
            address NULLS LAST, city NULLS LAST, state NULLS LAST, zip NULLS LAST,
            phone1 NULLS LAST, phone2 NULLS LAST
    ) = 1
)
