SELECT seq, status, address, zip, city, state FROM {{lookups}} WHERE route = 'get_address'
