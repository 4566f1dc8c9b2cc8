SELECT config_path, table_name,
       CASE WHEN status = 'discontinued' THEN 'ERROR_DISCONTINUED'
            WHEN refresh THEN if(data_check, 'PROCEED', 'REQUEST')
            WHEN @iso(end_date) IS NULL THEN 'ERROR_NO_END_DATE'
            WHEN data_check THEN 'PROCEED'
            WHEN status <> 'success' OR NOT data_ready THEN 'REQUEST'
            WHEN source_end IS NULL THEN 'ERROR_SOURCE'
            WHEN process_status IS DISTINCT FROM 'success' THEN 'PROCEED'
            WHEN source_end > @iso(end_date) + INTERVAL 1 MINUTE THEN 'REQUEST'
            ELSE 'SKIP' END AS decision
FROM configs JOIN source_end_times USING (config_path) LEFT JOIN statuses USING (table_name)
