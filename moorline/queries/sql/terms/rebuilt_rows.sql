SELECT file_id, obs, table_name, time_s, deployment, temperature, pressure, oxygen,
       @aligned(bin, beam, axis) AS beam, left(frame_type, 3) AS frame_type
FROM screened JOIN judged_rebuilds USING (table_name, file_id)
WHERE NOT failed AND NOT coalesce(obs = first_obs AND first_time = time_before, false)
