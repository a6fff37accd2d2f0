WITH origins AS (
    SELECT 'state' AS kind, added_in_batch AS since FROM {{load_states}}
    UNION ALL SELECT 'city', added_in_batch FROM {{load_cities}}
    UNION ALL SELECT 'company', added_in_batch FROM {{load_companies}}
    UNION ALL SELECT 'department', added_in_batch FROM {{load_departments}}
    UNION ALL SELECT 'membership', added_in_batch FROM {{load_memberships}}
    UNION ALL SELECT 'contact', NULL FROM contacts
    UNION ALL SELECT 'contact', batch_no FROM {{assign_contact_ids}}
    UNION ALL
    SELECT 'phone', first(batch_no ORDER BY batch_no NULLS FIRST)
    FROM {{phone_writes}} GROUP BY email, kind
    UNION ALL
    SELECT 'address', first(batch_no ORDER BY batch_no NULLS FIRST)
    FROM (
        SELECT email, batch_no FROM {{loaded_rows}}
        UNION ALL SELECT email, NULL FROM addresses JOIN contacts USING (contact_id)
    )
    GROUP BY email
)
SELECT
    batch_no,
    status,
    count(*) FILTER (kind = 'state') AS state_rows,
    count(*) FILTER (kind = 'city') AS city_rows,
    count(*) FILTER (kind = 'company') AS company_rows,
    count(*) FILTER (kind = 'department') AS department_rows,
    count(*) FILTER (kind = 'contact') AS contact_rows,
    count(*) FILTER (kind = 'address') AS address_rows,
    count(*) FILTER (kind = 'phone') AS phone_rows,
    count(*) FILTER (kind = 'membership') AS membership_rows
FROM {{ingest_report}} LEFT JOIN origins ON coalesce(since <= batch_no, true)
GROUP BY batch_no, status
