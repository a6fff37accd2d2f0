WITH counted AS (
    SELECT
        * REPLACE (1 AS batch_no),
        count(*) OVER (PARTITION BY email_key, lower(department)) AS dept_count
    FROM {{cleaned_rows}}
    WHERE first_name IS NOT NULL AND last_name IS NOT NULL
),
kept AS {{preferred_rows}}
SELECT
    row_number() OVER (ORDER BY email) AS contact_id, first_name, last_name, email, company,
    department, address, zip, city, state, principal_phone, alterno_phone
FROM {{written_values}}
