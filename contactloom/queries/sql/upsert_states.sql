WITH asked AS (
    SELECT state AS code, arg_max(name, seq) AS name, min(seq) AS first_seq, max(seq) AS last_seq
    FROM {{parse_requests}} WHERE route = 'post_state' GROUP BY state
)
SELECT
    coalesce(
        s.state_id,
        (SELECT coalesce(max(state_id), 0) FROM states)
            + row_number() OVER (PARTITION BY s.state_id ORDER BY first_seq)
    ) AS state_id,
    code,
    coalesce(asked.name, s.name) AS name,
    s.state_id IS NULL AS is_new,
    last_seq
FROM states s FULL JOIN asked USING (code)
