SELECT file_id, obs, table_name, CASE WHEN @valid(time_s) THEN time_s END AS time_s,
       @stamp(time_s) AS observed_at, deployment, temperature, pressure, oxygen, bin, beam,
       temperature_qartod_executed, pressure_qartod_executed, temperature_qc_results,
       left(frame_type, 3) AS frame_type
FROM landed
