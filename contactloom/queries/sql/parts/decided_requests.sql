WITH records AS {{request_records}},
new_contacts AS (SELECT email, min(seq) AS contact_since FROM {{contact_requests}} GROUP BY email),
new_states AS (
    SELECT state, min(seq) AS state_since
    FROM records WHERE valid AND route = 'post_state' GROUP BY state
)
SELECT
    *,
    route = 'post_city' OR coalesce(city <> '' AND state IS NOT NULL, false) AS is_placed,
    CASE
        WHEN NOT valid THEN 'invalid_field'
        WHEN target_email <> email THEN 'key_mismatch'
        WHEN route IN ('post_address', 'post_phone')
            AND email NOT IN (SELECT email FROM contacts)
            AND (contact_since < seq) IS NOT TRUE
            THEN 'unknown_contact'
        WHEN is_placed
            AND state NOT IN (SELECT upper(code) FROM states)
            AND (state_since < seq) IS NOT TRUE
            THEN 'unknown_state'
    END AS reason
FROM records LEFT JOIN new_contacts USING (email) LEFT JOIN new_states USING (state)
