SELECT batch_no, email, kind, number FROM {{phone_writes}} WHERE batch_no IS NOT NULL
