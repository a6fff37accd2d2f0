SELECT
    file_id, f[1] AS first_name, f[2] AS last_name, f[3] AS company_name, f[4] AS address,
    f[5] AS city, f[6] AS state, f[7] AS zip, f[8] AS phone1, f[9] AS phone2, f[10] AS email,
    f[11] AS department
FROM (
    SELECT file_id, list_transform(
        fields,
        lambda raw:
            replace(regexp_replace(nullif(raw, ''), '"((?:[^"]|"")*)"', '\1', 'g'), '""', '"')
    ) AS f
    FROM {{csv_records}}
    QUALIFY bool_and(len(fields) = 11) OVER (PARTITION BY file_id)
)
