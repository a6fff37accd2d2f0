WITH texts AS (
    SELECT email AS raw, count(*) FILTER (NOT stored) AS staged_count, bool_or(stored) AS is_stored
    FROM (SELECT email, false AS stored FROM staged_rows UNION ALL SELECT email, true FROM contacts)
    WHERE email IS NOT NULL
    GROUP BY email
)
SELECT raw AS email, normalized IS NOT NULL AS valid, normalized, staged_count, is_stored
FROM {{stripped_texts}}
