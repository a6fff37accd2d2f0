SELECT
    file_id,
    file_name,
    timezone('UTC', received_at) AS received_at,
    first_value(file_id) OVER same_text AS first_file_id,
    timezone('UTC', first_value(upload_files.received_at) OVER same_text) AS first_received_at
FROM upload_files
WHERE csv_text <> ''
WINDOW same_text AS (PARTITION BY csv_text ORDER BY file_id)
QUALIFY file_id > first_file_id
