SELECT row_number() OVER (ORDER BY code) AS place, state_id, code, name FROM states
