SELECT row_number() OVER (ORDER BY state_code, name) AS place, * FROM {{stored_cities}}
