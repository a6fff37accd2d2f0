SELECT unnest([
    'states', 'cities', 'companies', 'departments', 'contacts', 'addresses', 'phones', 'memberships'
]) AS table_name
