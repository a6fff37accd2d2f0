WITH members AS (
    SELECT
        *, row_number() OVER (PARTITION BY cluster_id ORDER BY updated_at DESC, contact_id) AS turn
    FROM {{identity_clusters}} JOIN contacts USING (contact_id)
)
SELECT
    contact_id, email, cluster_size AS merged_contacts, address_from, principal_phone,
    coalesce(kinds, 0) AS phone_count, coalesce(held, 0) AS membership_count
FROM members
LEFT JOIN (
    SELECT cluster_id, arg_min(contact_id, turn) AS address_from
    FROM members JOIN addresses USING (contact_id) GROUP BY cluster_id
) USING (cluster_id)
LEFT JOIN (
    SELECT
        cluster_id, count(DISTINCT kind) AS kinds,
        arg_min(number, turn) FILTER (kind = 'principal') AS principal_phone
    FROM members JOIN phones USING (contact_id) GROUP BY cluster_id
) USING (cluster_id)
LEFT JOIN (
    SELECT cluster_id, count(DISTINCT memberships.department_id) AS held
    FROM members JOIN memberships USING (contact_id) GROUP BY cluster_id
) USING (cluster_id)
WHERE turn = 1
