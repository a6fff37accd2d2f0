SELECT
    email,
    (row_number() OVER in_turn)::INTEGER AS version_no,
    tracked.*,
    written_at AS valid_from,
    lead(written_at) OVER in_turn AS valid_to
FROM {{contact_transitions}}
WHERE previous IS DISTINCT FROM tracked
WINDOW in_turn AS (PARTITION BY email ORDER BY batch_no NULLS FIRST)
