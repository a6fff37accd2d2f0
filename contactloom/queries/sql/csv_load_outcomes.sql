WITH staged_rows AS {{files_as_batches}},
inserts AS (SELECT batch_no AS file_id, count(*) AS added FROM {{assign_contact_ids}} GROUP BY batch_no)
SELECT
    file_id,
    file_name,
    verdict,
    CASE verdict WHEN 'ok' THEN 0 WHEN 'missing' THEN 2 WHEN 'null_name' THEN 3 ELSE 1 END AS exit_code,
    records AS staged,
    ((SELECT count(*) FROM contacts) + sum(coalesce(added, 0)) OVER so_far)::BIGINT AS contacts_after,
    count(*) FILTER (verdict <> 'ok') OVER so_far AS refused_so_far
FROM {{csv_file_verdicts}} LEFT JOIN inserts USING (file_id)
WINDOW so_far AS (ORDER BY file_id)
