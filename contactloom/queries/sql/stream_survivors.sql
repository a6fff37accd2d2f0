WITH counted AS (
    SELECT
        * REPLACE (1 AS batch_no),
        count(*) OVER (PARTITION BY email_key, lower(department)) AS dept_count,
        count(*) OVER (PARTITION BY email_key) AS source_rows
    FROM {{cleaned_rows}}
)
SELECT * EXCLUDE (batch_no) FROM {{preferred_rows}}
