SELECT table_name, if(stored, 'success', 'failed') AS process_status,
       if(stored, 's3://live.example/' || table_name, cloud_location) AS cloud_location,
       if(stored, start_time, @iso(start_date)) AS start_date,
       if(stored, end_time, @iso(end_date)) AS end_date,
       TIMESTAMP '2025-03-03' AS processed_at,
       if(stored AND ends_with(data_response, 'refresh'), TIMESTAMP '2025-03-03', @iso(last_refresh))
           AS last_refresh,
       data_check AND NOT stored AS data_check
FROM (SELECT *, end_time IS NOT NULL AS stored FROM statuses LEFT JOIN spans USING (table_name)) s
WHERE s.data_check OR s.process_status IN ('pending', 'failed')
