SELECT * FROM (
    SELECT 'contacts' AS table_name, contact_id, '' AS item FROM contacts
    UNION ALL SELECT 'addresses', contact_id, '' FROM addresses
    UNION ALL SELECT 'phones', contact_id, kind FROM phones
    UNION ALL SELECT 'memberships', contact_id, department_id::VARCHAR FROM memberships
)
WHERE contact_id IN (SELECT contact_id FROM deletions)
