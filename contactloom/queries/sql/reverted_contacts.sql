WITH versions AS (
    SELECT *, (first_name, last_name, company, department, address, zip, city, state) AS tracked
    FROM {{contact_history}}
)
SELECT
    later.email,
    later.version_no,
    max(earlier.version_no) AS restored_version,
    arg_max(earlier.valid_to, earlier.version_no) AS outdated_since,
    later.valid_from AS reverted_at
FROM versions later
JOIN versions earlier
    ON earlier.email = later.email
    AND earlier.version_no < later.version_no
    AND earlier.tracked IS NOT DISTINCT FROM later.tracked
GROUP BY later.email, later.version_no, later.valid_from
