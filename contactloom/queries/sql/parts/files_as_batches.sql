SELECT file_id AS batch_no, received_at AS loaded_at, r.* EXCLUDE (file_id)
FROM {{csv_scan}} r JOIN upload_files USING (file_id)
