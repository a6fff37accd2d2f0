SELECT
    table_name,
    if(table_name = 'memberships', (SELECT count(DISTINCT m) FROM memberships m), row_count)
        AS row_count
FROM {{row_counts}} JOIN {{table_names}} USING (table_name)
