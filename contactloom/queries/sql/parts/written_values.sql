-- The rows of the enclosing statement's table "kept", with the values that a load stores.
SELECT
    * EXCLUDE (company_name, address, zip, city, state, phone1, phone2),
    nullif(company_name, '') AS company,
    nullif(address, '') AS address,
    nullif(zip, '') AS zip,
    CASE WHEN city <> '' AND regexp_full_match(state, '[A-Z]{2}') THEN city END AS city,
    CASE WHEN city <> '' AND regexp_full_match(state, '[A-Z]{2}') THEN state END AS state,
    state AS code,
    nullif(phone1, '') AS principal_phone,
    nullif(phone2, '') AS alterno_phone
FROM kept
