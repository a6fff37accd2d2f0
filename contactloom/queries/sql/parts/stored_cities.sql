SELECT city_id, cities.name, code AS state_code FROM cities JOIN states USING (state_id)
