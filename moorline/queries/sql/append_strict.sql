SELECT file_id, obs, table_name, time_s, temperature, pressure
FROM landed LEFT JOIN spans USING (table_name)
WHERE @valid(time_s) AND coalesce(time_s > end_time_s, true)
QUALIFY row_number() OVER (PARTITION BY table_name, time_s ORDER BY file_id, obs) = 1
