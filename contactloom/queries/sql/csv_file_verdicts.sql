WITH staged_rows AS {{files_as_batches}},
shapes AS (
    SELECT file_id, count(*) AS records, bool_or(len(fields) <> 11) AS is_ragged
    FROM {{csv_records}} GROUP BY file_id
),
contents AS (
    SELECT
        batch_no AS file_id, count(*) AS survivors,
        bool_or(first_name IS NULL OR last_name IS NULL) AS is_nameless
    FROM {{pick_survivors}} GROUP BY batch_no
)
SELECT
    file_id,
    file_name,
    CASE
        WHEN csv_text IS NULL THEN 'missing'
        WHEN len(string_split(csv_text, '"')) % 2 = 0 THEN 'unclosed_quote'
        WHEN is_ragged THEN 'field_count'
        WHEN is_nameless THEN 'null_name'
        ELSE 'ok'
    END AS verdict,
    CASE WHEN verdict IN ('ok', 'null_name') THEN coalesce(shapes.records, 0) END AS records,
    CASE WHEN verdict IN ('ok', 'null_name') THEN coalesce(contents.survivors, 0) END AS survivors
FROM upload_files LEFT JOIN shapes USING (file_id) LEFT JOIN contents USING (file_id)
