SELECT file_id, obs, table_name, time_s, temperature, temperature_qartod_executed,
       pressure_qartod_executed
FROM screened
