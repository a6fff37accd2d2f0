WITH asked AS (
    SELECT seq, name, department_id AS stored_id, min(seq) OVER (PARTITION BY name) AS first_seq
    FROM {{parse_requests}} LEFT JOIN departments USING (name)
    WHERE route = 'post_department'
)
SELECT seq, name, stored_id IS NULL AND seq = first_seq AS created, coalesce(
    stored_id,
    (SELECT coalesce(max(department_id), 0) FROM departments)
        + dense_rank() OVER (PARTITION BY stored_id ORDER BY first_seq)
) AS department_id
FROM asked
