SELECT batch_no, timezone('UTC', max(loaded_at)) AS written_at
FROM staged_rows
WHERE batch_no NOT IN (
    SELECT batch_no FROM {{pick_survivors}} WHERE first_name IS NULL OR last_name IS NULL
)
GROUP BY batch_no
