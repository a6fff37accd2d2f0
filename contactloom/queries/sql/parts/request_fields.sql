-- One row per write request and field that its route declares.
WITH declared AS (
    SELECT route, rtrim(entry, '?') AS field, entry LIKE '%?' AS is_optional
    FROM (
        SELECT route, unnest(string_split(entries, ' ')) AS entry
        FROM (VALUES
            ('post_contact', 'first_name last_name email company? department?'),
            ('put_contact', 'first_name last_name email company? department? param'),
            ('post_address', 'email address? zip? city? state?'),
            ('post_phone', 'email kind number'),
            ('post_company', 'name'),
            ('post_department', 'name'),
            ('post_state', 'code name'),
            ('post_city', 'name state_code')
        ) AS routes(route, entries)
    )
),
sent AS (
    SELECT DISTINCT
        seq, route, param, timezone('UTC', received_at) AS received_at,
        CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS object
    FROM api_requests
    WHERE route IN (SELECT route FROM declared)
),
members AS (
    SELECT seq, m.key AS field, arg_max(m.type, m.id) AS type, arg_max_null(m.value, m.id) AS json
    FROM sent, json_each(sent.object) m
    GROUP BY seq, m.key
),
texts AS (
    SELECT
        seq, route, received_at, field, is_optional, object IS NOT NULL AS is_object,
        CASE WHEN field = 'param' THEN param WHEN type = 'VARCHAR' THEN json ->> '$' END AS raw,
        coalesce(type, 'NULL') = 'NULL' AS is_absent
    FROM sent JOIN declared USING (route) LEFT JOIN members USING (seq, field)
)
SELECT
    seq, route, received_at, field, is_object,
    CASE
        WHEN field IN ('address', 'zip', 'city') THEN raw
        WHEN field IN ('email', 'param') THEN normalized
        WHEN field IN ('code', 'state_code', 'state')
            THEN if(regexp_full_match(stripped, '[A-Za-z]{2}'), upper(stripped), NULL)
        WHEN length(stripped) >= if(field = 'number', 5, 1) THEN stripped
    END AS value,
    value IS NULL AND NOT (is_optional AND is_absent) AS fails
FROM {{stripped_texts}}
