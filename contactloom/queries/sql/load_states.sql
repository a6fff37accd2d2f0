SELECT state_id, code, name, NULL::BIGINT AS added_in_batch FROM states
UNION ALL
SELECT
    (SELECT coalesce(max(state_id), 0) FROM states)
        + row_number() OVER (ORDER BY min(batch_no), code),
    code, code, min(batch_no)
FROM {{loaded_rows}}
WHERE regexp_full_match(code, '[A-Z]{2}') AND code NOT IN (SELECT code FROM states)
GROUP BY code
