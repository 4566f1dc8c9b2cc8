SELECT file_id, listing, table_name, start_time, end_time, size_bytes FROM data_files
WHERE start_time >= TIMESTAMP '2025-02-01' AND end_time <= TIMESTAMP '2025-03-01'
