-- Splitting at every quote leaves the unquoted stretches at the odd places. There, commas and line
-- ends are swapped for two noncharacters, at which the text is then split.
WITH marked AS (
    SELECT file_id, array_to_string(list_transform(
        string_split(csv_text, '"'),
        lambda part, place: if(
            place % 2 = 1,
            replace(regexp_replace(part, '\r?\n', chr(64976), 'g'), ',', chr(64977)),
            part
        )
    ), '"') AS text
    FROM upload_files
    WHERE len(string_split(csv_text, '"')) % 2 = 1
)
SELECT file_id, string_split(record, chr(64977)) AS fields
FROM (
    SELECT
        file_id,
        unnest(string_split(regexp_replace(text, '\x{FDD0}$', ''), chr(64976))[2:]) AS record
    FROM marked
)
