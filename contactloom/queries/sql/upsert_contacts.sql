WITH acting AS (SELECT * FROM {{contact_requests}} WHERE route = 'post_contact')
SELECT * EXCLUDE (added_by) FROM {{contacts_after_requests}}
