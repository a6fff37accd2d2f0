SELECT * EXCLUDE (loaded_at), concat_ws(
    ',',
    if(first_name IS NULL, 'null_first_name', NULL),
    if(last_name IS NULL, 'null_last_name', NULL),
    if(coalesce(trim(email, ' '), '') = '', 'blank_email', NULL),
    if(NOT regexp_full_match(state, ' *([A-Za-z]{2})? *'), 'bad_state', NULL)
) AS problems
FROM staged_rows
WHERE problems <> ''
