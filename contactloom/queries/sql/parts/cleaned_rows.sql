SELECT
    batch_no,
    lower(trim(email, ' ')) AS email_key,
    trim(first_name, ' ') AS first_name,
    trim(last_name, ' ') AS last_name,
    trim(company_name, ' ') AS company_name,
    trim(address, ' ') AS address,
    trim(city, ' ') AS city,
    upper(trim(state, ' ')) AS state,
    trim(zip, ' ') AS zip,
    trim(phone1, ' ') AS phone1,
    trim(phone2, ' ') AS phone2,
    trim(email, ' ') AS email,
    trim(department, ' ') AS department
FROM staged_rows
WHERE trim(email, ' ') <> ''
