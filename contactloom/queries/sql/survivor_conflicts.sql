WITH given AS (
    SELECT * FROM {{cleaned_rows}}
    UNPIVOT (value FOR field_name IN (COLUMNS(* EXCLUDE (batch_no, email_key))))
),
winning AS (
    SELECT * FROM {{pick_survivors}}
    UNPIVOT (
        kept FOR field_name IN (COLUMNS(* EXCLUDE (batch_no, email_key, dept_count, source_rows)))
    )
)
SELECT
    batch_no, email_key, field_name, nullif(kept, '') AS kept_value,
    count(DISTINCT value) AS lost_values, count(*) AS lost_rows
FROM given LEFT JOIN winning USING (batch_no, email_key, field_name)
WHERE value <> '' AND value IS DISTINCT FROM kept
GROUP BY ALL
