WITH kept AS (SELECT * FROM {{pick_survivors}} JOIN {{accepted_batches}} USING (batch_no))
SELECT * FROM {{written_values}}
