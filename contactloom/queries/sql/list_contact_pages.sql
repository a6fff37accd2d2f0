WITH pages AS (
    SELECT DISTINCT seq, coalesce(page_offset, 0) AS skipped, coalesce(page_limit, 20) AS size
    FROM api_requests
    WHERE route = 'list_contacts' AND skipped >= 0
),
listing AS (SELECT *, row_number() OVER (ORDER BY contact_id) AS n FROM {{stored_contacts}})
SELECT seq, n - skipped AS place, contact_id, first_name, last_name, email, company, department
FROM pages JOIN listing ON n > skipped AND n <= skipped::HUGEINT + size
