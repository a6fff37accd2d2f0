-- The enclosing statement's table "texts", with its column "raw" stripped and read as an email.
SELECT *, CASE
    WHEN length(stripped) <= 254
        AND len(string_split(stripped, '@')) = 2
        AND length(split_part(stripped, '@', 1)) <= 64
        AND list_bool_and(list_transform(
            string_split(split_part(stripped, '@', 1), '.'),
            lambda run: regexp_full_match(run, '[A-Za-z0-9!#$%&''*+/=?^_`{|}~-]+')
        ))
        AND contains(split_part(stripped, '@', 2), '.')
        AND list_bool_and(list_transform(
            string_split(split_part(stripped, '@', 2), '.'),
            lambda part: regexp_full_match(part, '[A-Za-z0-9-]{1,63}') AND part = trim(part, '-')
        ))
        AND regexp_matches(stripped, '[A-Za-z]$')
    THEN split_part(stripped, '@', 1) || '@' || lower(split_part(stripped, '@', 2))
END AS normalized
FROM (
    SELECT *, regexp_replace(raw, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS stripped
    FROM texts
)
