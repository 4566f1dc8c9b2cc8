WITH widths AS (
    SELECT table_name, name AS widest_variable,
           try(list_reduce(
               list_filter(shape, lambda n, i: dims[i] IS DISTINCT FROM 'time')::HUGEINT[]
                   || [item_size],
               lambda a, b: a * b
           )::BIGINT) AS row_bytes
    FROM store_variables
    WHERE list_contains(dims, 'time') AND len(dims) = len(shape)
), widest AS (
    SELECT *, ceil(100000000 / row_bytes)::BIGINT::VARCHAR AS digits
    FROM widths WHERE row_bytes > 0
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY row_bytes DESC, widest_variable) = 1
)
SELECT table_name, widest_variable, row_bytes,
       rpad(left(digits, 2), length(digits)::INT, '0')::BIGINT AS rows_per_file,
       coalesce(row_count, 0) AS row_count
FROM widest LEFT JOIN spans USING (table_name)
