SELECT * EXCLUDE (email_key), email_key, lower(department) AS dept_key FROM {{cleaned_rows}}
