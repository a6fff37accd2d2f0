WITH asked AS (
    SELECT seq, name, company_id AS stored_id, min(seq) OVER (PARTITION BY name) AS first_seq
    FROM {{parse_requests}} LEFT JOIN companies USING (name)
    WHERE route = 'post_company'
)
SELECT seq, name, stored_id IS NULL AND seq = first_seq AS created, coalesce(
    stored_id,
    (SELECT coalesce(max(company_id), 0) FROM companies)
        + dense_rank() OVER (PARTITION BY stored_id ORDER BY first_seq)
) AS company_id
FROM asked
