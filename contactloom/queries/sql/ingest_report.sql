WITH batches AS (
    SELECT
        batch_no,
        batch_no IN (SELECT batch_no FROM {{accepted_batches}}) AS is_loaded,
        count(*) AS staged,
        count(*) FILTER (coalesce(trim(email, ' '), '') = '') AS without_email,
        count(DISTINCT nullif(lower(trim(email, ' ')), '')) AS survivors
    FROM staged_rows
    GROUP BY batch_no
),
added AS {{assign_contact_ids}}
SELECT
    batch_no,
    CASE WHEN is_loaded THEN 'loaded' ELSE 'refused' END AS status,
    staged, without_email, survivors,
    staged - without_email - survivors AS losers,
    inserted,
    CASE WHEN is_loaded THEN survivors - inserted ELSE 0 END AS updated,
    (SELECT count(*) FROM contacts)
        + (SELECT count(*) FROM added WHERE added.batch_no <= b.batch_no) AS contacts_after
FROM (
    SELECT *, (SELECT count(*) FROM added WHERE added.batch_no = batches.batch_no) AS inserted
    FROM batches
) b
