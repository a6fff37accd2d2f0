SELECT
    contact_id,
    c.email,
    count(*) AS staged_count,
    count(DISTINCT batch_no) AS batches,
    max(batch_no) AS last_batch,
    bool_or(loaded_at > first_asked) AS after_asking
FROM contacts c
JOIN (SELECT contact_id, min(asked_at) AS first_asked FROM deletions GROUP BY ALL)
    USING (contact_id)
JOIN staged_rows s ON nullif(lower(trim(s.email, ' ')), '') = lower(c.email)
GROUP BY contact_id, c.email
