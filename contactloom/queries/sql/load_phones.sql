SELECT email, kind, number
FROM {{phone_writes}}
QUALIFY row_number() OVER (PARTITION BY email, kind ORDER BY batch_no DESC NULLS LAST) = 1
