SELECT row_id, NULL::BIGINT AS file_id, NULL::BIGINT AS obs, table_name, time_s, temperature,
       pressure, NULL::DOUBLE AS oxygen, conductivity
FROM stored_rows
UNION ALL
SELECT NULL, file_id, obs, l.table_name, time_s, temperature,
       if(count(pressure) OVER (PARTITION BY l.table_name, file_id) = 0, p.fill_value, pressure),
       oxygen, c.fill_value
FROM landed l
LEFT JOIN store_variables p ON p.table_name = l.table_name AND p.name = 'pressure'
LEFT JOIN store_variables c ON c.table_name = l.table_name AND c.name = 'conductivity'
