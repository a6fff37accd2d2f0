SELECT
    batch_no,
    email,
    CASE
        WHEN previous IS NULL THEN 'insert'
        WHEN previous IS DISTINCT FROM tracked THEN 'update'
        ELSE 'unchanged'
    END AS change_type,
    CASE WHEN change_type = 'update' THEN concat_ws(
        ',',
        if(previous.first_name IS DISTINCT FROM tracked.first_name, 'first_name', NULL),
        if(previous.last_name IS DISTINCT FROM tracked.last_name, 'last_name', NULL),
        if(previous.company IS DISTINCT FROM tracked.company, 'company', NULL),
        if(previous.department IS DISTINCT FROM tracked.department, 'department', NULL),
        if(previous.address IS DISTINCT FROM tracked.address, 'address', NULL),
        if(previous.zip IS DISTINCT FROM tracked.zip, 'zip', NULL),
        if(previous.city IS DISTINCT FROM tracked.city, 'city', NULL),
        if(previous.state IS DISTINCT FROM tracked.state, 'state', NULL)
    ) END AS changed_fields
FROM {{contact_transitions}}
WHERE batch_no IS NOT NULL
