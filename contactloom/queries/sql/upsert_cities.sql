WITH asked AS (
    SELECT
        seq, r.name, state, city_id AS stored_id,
        state IN (SELECT code FROM states) AS is_known,
        min(seq) OVER (PARTITION BY r.name, state) AS first_seq
    FROM {{parse_requests}} r
    LEFT JOIN {{stored_cities}} c ON c.name = r.name AND c.state_code = r.state
    WHERE route = 'post_city'
)
SELECT
    seq,
    name,
    state AS state_code,
    CASE
        WHEN NOT is_known THEN 'unknown_state'
        WHEN stored_id IS NULL AND seq = first_seq THEN 'created'
        ELSE 'existing'
    END AS outcome,
    CASE WHEN is_known THEN coalesce(
        stored_id,
        (SELECT coalesce(max(city_id), 0) FROM cities)
            + dense_rank() OVER (PARTITION BY is_known, stored_id ORDER BY first_seq)
    ) END AS city_id
FROM asked
