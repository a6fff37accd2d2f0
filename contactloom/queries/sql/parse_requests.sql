SELECT * EXCLUDE (received_at, valid) FROM {{request_records}} WHERE valid
