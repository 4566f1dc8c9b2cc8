SELECT table_name, name, dtype,
    coalesce(list_transform(dims, lambda dim, place: CASE
        WHEN dim = 'time' THEN coalesce(row_count, 0)
        ELSE coalesce(shape[place], len(bin)) END), shape) AS shape,
    dims, fill_value, units
FROM scan_variable_metadata
JOIN stores USING (table_name)
LEFT JOIN (SELECT table_name, count(*) AS row_count FROM stored_rows GROUP BY 1) USING (table_name)
