WITH runs AS (
    SELECT DISTINCT company_id, substr(plain, unnest(range(1, length(plain) - 1)), 3) AS trigram
    FROM (
        SELECT company_id, regexp_replace(lower(name), '[^\pL\p{Nd}]', '', 'g') AS plain
        FROM companies
    )
),
sized AS (SELECT *, count(*) OVER (PARTITION BY company_id) AS size FROM runs)
SELECT
    a.company_id AS company_id_a,
    b.company_id AS company_id_b,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b USING (trigram)
WHERE a.company_id < b.company_id
GROUP BY a.company_id, b.company_id, a.size, b.size
HAVING similarity >= 0.8
