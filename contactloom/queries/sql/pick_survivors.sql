WITH counted AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY batch_no, email_key, lower(department)) AS dept_count,
        count(*) OVER (PARTITION BY batch_no, email_key) AS source_rows
    FROM {{cleaned_rows}}
)
SELECT * FROM {{preferred_rows}}
