WITH writes AS (
    SELECT seq, state AS code, name FROM {{decided_requests}}
    WHERE route = 'post_state' AND reason IS NULL
),
versions AS (
    SELECT NULL::BIGINT AS written_by, code, name FROM states UNION ALL FROM writes
),
ids AS (
    SELECT code, state_id FROM states
    UNION ALL
    SELECT code, (SELECT coalesce(max(state_id), 0) FROM states) + row_number() OVER (ORDER BY min(seq))
    FROM writes ANTI JOIN states USING (code) GROUP BY code
),
seen AS (
    SELECT * FROM (SELECT DISTINCT seq FROM api_requests WHERE route = 'list_states')
    JOIN versions ON coalesce(written_by < seq, true)
    QUALIFY row_number() OVER (PARTITION BY seq, code ORDER BY written_by DESC NULLS LAST) = 1
)
SELECT seq, row_number() OVER (PARTITION BY seq ORDER BY code) AS place, state_id, code, name, written_by
FROM seen JOIN ids USING (code)
