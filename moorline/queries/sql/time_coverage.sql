SELECT table_name, coalesce(row_count, 0) AS row_count, coalesce(missing_times, 0) AS missing_times,
       start_time, end_time, end_time_s,
       table_name IN (SELECT table_name FROM store_variables WHERE name = 'time') AS has_time
FROM spans FULL JOIN stores USING (table_name)
