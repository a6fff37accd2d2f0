SELECT seq, (row_number() OVER (PARTITION BY seq ORDER BY kind))::INTEGER AS place, kind, number
FROM {{lookups}} JOIN phones USING (contact_id)
WHERE route = 'get_phones'
