SELECT
    batch_no,
    field_name,
    count(*) AS row_count,
    count(*) FILTER (value IS NULL) AS null_rows,
    count(*) FILTER (trim(value, ' ') = '') AS blank_rows,
    count(*) FILTER (trim(value, ' ') NOT IN ('', value)) AS padded_rows,
    count(DISTINCT nullif(trim(value, ' '), '')) AS distinct_values,
    max(length(value))::INTEGER AS max_length
FROM staged_rows
UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (batch_no, loaded_at))))
GROUP BY batch_no, field_name
