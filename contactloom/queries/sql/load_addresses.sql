SELECT email, address, zip, city, state FROM {{contacts_after_loads}} WHERE has_address
