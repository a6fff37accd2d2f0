-- Two names are within one edit if cutting one character from either or both, at the same place,
-- makes them equal. The built-in edit distance counts bytes, so it only narrows the pairs down.
WITH residents AS (
    SELECT contact_id, city_id, lower(first_name || ' ' || last_name) AS name
    FROM contacts JOIN addresses USING (contact_id)
    WHERE first_name <> '' AND last_name <> ''
),
nearby AS MATERIALIZED (
    SELECT
        a.contact_id AS contact_id_a, b.contact_id AS contact_id_b, city_id,
        a.name AS x, b.name AS y
    FROM residents a JOIN residents b USING (city_id)
    WHERE a.contact_id < b.contact_id AND levenshtein(a.name, b.name) <= 4
)
SELECT contact_id_a, contact_id_b, city_id, (x <> y)::INTEGER AS distance
FROM nearby
WHERE list_bool_or(list_transform(
    range(greatest(length(x), length(y))),
    lambda i: left(x, i) = left(y, i)
        AND (x[i + 2:] = y[i + 2:] OR x[i + 2:] = y[i + 1:] OR x[i + 1:] = y[i + 2:])
))
