WITH sized AS (
    SELECT table_name, count(*)::INT AS num_variables, coalesce(sum(nbytes), 0)::BIGINT AS bytes_size,
           coalesce(list(name ORDER BY name) FILTER (product_id IS NOT NULL), []) AS data_products
    FROM store_variables GROUP BY table_name HAVING bool_or(name = 'time')
)
SELECT table_name, instrument_rd, num_variables, bytes_size, @size_text(bytes_size) AS size_text,
       data_products, start_time, end_time
FROM sized JOIN spans USING (table_name) JOIN valid_series ON folder = table_name
WHERE is_valid AND end_time IS NOT NULL
