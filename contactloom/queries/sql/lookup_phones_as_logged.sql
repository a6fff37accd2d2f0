SELECT l.seq, kind, number, w.seq AS written_by
FROM {{lookups}} l
JOIN (
    SELECT email, kind, number, seq
    FROM {{decided_requests}} WHERE reason IS NULL AND route = 'post_phone'
    UNION ALL SELECT email, kind, number, NULL FROM phones JOIN contacts USING (contact_id)
) w ON w.email = l.normalized AND coalesce(w.seq < l.seq, true)
WHERE l.route = 'get_phones'
QUALIFY row_number() OVER (PARTITION BY l.seq, kind ORDER BY w.seq DESC NULLS LAST) = 1
