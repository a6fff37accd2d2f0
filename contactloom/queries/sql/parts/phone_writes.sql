WITH loaded AS {{loaded_rows}}
SELECT * FROM (
    SELECT email, kind, number, NULL AS batch_no FROM phones JOIN contacts USING (contact_id)
    UNION ALL SELECT email, 'principal', principal_phone, batch_no FROM loaded
    UNION ALL SELECT email, 'alterno', alterno_phone, batch_no FROM loaded
)
WHERE number IS NOT NULL
