SELECT file_id, f.table_name,
       (row_number() OVER (PARTITION BY f.table_name ORDER BY start_ts, file_id))::INT AS file_order,
       result.download_catalog || '/' || name AS source_url, result.request_dt AS retrieved_dt,
       's3://staging.example/' || f.table_name AS staging_location,
       's3://live.example/' || f.table_name AS final_location,
       's3://flags.example/' || f.table_name AS flag_location
FROM statuses s
JOIN request_log ON file_path = data_response
JOIN data_files f ON f.table_name = s.table_name AND f.listing = result.listing
WHERE data_check
