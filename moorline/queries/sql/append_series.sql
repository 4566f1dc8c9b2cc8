-- chosen_files: daily_files
SELECT a.* REPLACE (if(lacking.file_id IS NULL, a.pressure, v.fill_value) AS pressure)
FROM appended_rows a
LEFT JOIN (
    SELECT table_name, file_id FROM observations GROUP BY ALL HAVING count(pressure) = 0
) lacking ON lacking.table_name = a.table_name AND lacking.file_id = a.file_id
LEFT JOIN store_variables v ON v.table_name = a.table_name AND v.name = 'pressure'
