SELECT *, count(*) OVER (PARTITION BY batch_no, email_key, dept_key) AS dept_count
FROM {{clean_columns}}
