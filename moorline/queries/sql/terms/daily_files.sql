SELECT * FROM data_files
WHERE listing IN (SELECT result.listing FROM request_log WHERE ends_with(file_path, 'daily'))
