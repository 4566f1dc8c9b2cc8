SELECT table_name, write_id, last_updated, coalesce(status, 'unknown') AS status, process_status,
       coalesce(data_ready, false) AS data_ready, coalesce(data_check, false) AS data_check,
       data_response, start_date, end_date, last_refresh
FROM (SELECT DISTINCT table_name FROM configs WHERE table_name IS NOT NULL)
LEFT JOIN statuses USING (table_name)
