SELECT company_id, name, NULL::BIGINT AS added_in_batch FROM companies
UNION ALL
SELECT
    (SELECT coalesce(max(company_id), 0) FROM companies)
        + row_number() OVER (ORDER BY min(batch_no), company),
    company, min(batch_no)
FROM {{loaded_rows}}
WHERE company IS NOT NULL AND company NOT IN (SELECT name FROM companies)
GROUP BY company
