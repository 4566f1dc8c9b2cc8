SELECT file_id, obs, table_name, time_s, deployment, temperature, pressure, oxygen,
       @aligned(bin, beam, axis) AS beam, left(frame_type, 3) AS frame_type
FROM landed JOIN judged_appends USING (table_name, file_id)
WHERE reason IS NULL AND (obs <> first_obs OR first_time IS DISTINCT FROM time_before)
