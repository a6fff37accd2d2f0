SELECT department_id, name, NULL::BIGINT AS added_in_batch FROM departments
UNION ALL
SELECT
    (SELECT coalesce(max(department_id), 0) FROM departments)
        + row_number() OVER (ORDER BY min(batch_no), name),
    name, min(batch_no)
FROM (SELECT batch_no, trim(department, ' ') AS name FROM staged_rows)
JOIN {{accepted_batches}} USING (batch_no)
WHERE name <> '' AND name NOT IN (SELECT name FROM departments)
GROUP BY name
