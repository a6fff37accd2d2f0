SELECT * EXCLUDE (batch_no, loaded_at)
FROM staged_rows
WHERE batch_no = (SELECT max(batch_no) FROM staged_rows)
